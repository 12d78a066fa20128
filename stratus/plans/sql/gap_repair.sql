-- gap_repair: DuckDB statement of the result, over the input tables as views.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY location_id, "timestamp"
    ORDER BY ingested_at DESC,
      CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END DESC NULLS LAST,
      coalesce(isnan(temperature_c), false) DESC,
      temperature_f DESC NULLS LAST, humidity_pct DESC NULLS LAST, precipitation_mm DESC NULLS LAST, precipitation_in DESC NULLS LAST, rain_mm DESC NULLS LAST, rain_in DESC NULLS LAST, snowfall_cm DESC NULLS LAST, snowfall_in DESC NULLS LAST, wind_speed_kmh DESC NULLS LAST, wind_speed_mph DESC NULLS LAST, wind_speed_ms DESC NULLS LAST, wind_direction_deg DESC NULLS LAST, wind_gusts_kmh DESC NULLS LAST, wind_gusts_mph DESC NULLS LAST, pressure_hpa DESC NULLS LAST, pressure_inhg DESC NULLS LAST, cloud_cover_pct DESC NULLS LAST, weather_code DESC NULLS LAST, et0_mm DESC NULLS LAST, et0_in DESC NULLS LAST) AS rn
  FROM gold_obs
),
state AS (
  SELECT location_id, timezone('UTC', "timestamp") AS "timestamp",
    CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
    CASE WHEN isnan(temperature_f) THEN NULL ELSE temperature_f END AS temperature_f,
    CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS humidity_pct,
    CASE WHEN isnan(precipitation_mm) THEN NULL ELSE precipitation_mm END AS precipitation_mm,
    CASE WHEN isnan(precipitation_in) THEN NULL ELSE precipitation_in END AS precipitation_in,
    CASE WHEN isnan(rain_mm) THEN NULL ELSE rain_mm END AS rain_mm,
    CASE WHEN isnan(rain_in) THEN NULL ELSE rain_in END AS rain_in,
    CASE WHEN isnan(snowfall_cm) THEN NULL ELSE snowfall_cm END AS snowfall_cm,
    CASE WHEN isnan(snowfall_in) THEN NULL ELSE snowfall_in END AS snowfall_in,
    CASE WHEN isnan(wind_speed_kmh) THEN NULL ELSE wind_speed_kmh END AS wind_speed_kmh,
    CASE WHEN isnan(wind_speed_mph) THEN NULL ELSE wind_speed_mph END AS wind_speed_mph,
    CASE WHEN isnan(wind_speed_ms) THEN NULL ELSE wind_speed_ms END AS wind_speed_ms,
    CASE WHEN isnan(wind_direction_deg) THEN NULL ELSE wind_direction_deg END AS wind_direction_deg,
    CASE WHEN isnan(wind_gusts_kmh) THEN NULL ELSE wind_gusts_kmh END AS wind_gusts_kmh,
    CASE WHEN isnan(wind_gusts_mph) THEN NULL ELSE wind_gusts_mph END AS wind_gusts_mph,
    CASE WHEN isnan(pressure_hpa) THEN NULL ELSE pressure_hpa END AS pressure_hpa,
    CASE WHEN isnan(pressure_inhg) THEN NULL ELSE pressure_inhg END AS pressure_inhg,
    CASE WHEN isnan(cloud_cover_pct) THEN NULL ELSE cloud_cover_pct END AS cloud_cover_pct,
    weather_code,
    CASE WHEN isnan(et0_mm) THEN NULL ELSE et0_mm END AS et0_mm,
    CASE WHEN isnan(et0_in) THEN NULL ELSE et0_in END AS et0_in,
    timezone('UTC', ingested_at) AS ingested_at
  FROM ranked WHERE rn = 1
),
hours AS (SELECT DISTINCT location_id, date_trunc('hour', "timestamp") AS hour FROM state),
gaps AS (
  SELECT location_id, hour AS gap_end, lag(hour) OVER (PARTITION BY location_id ORDER BY hour) AS gap_start
  FROM hours WHERE location_id IN (SELECT location_id FROM site_catalog)
),
holes AS (
  SELECT location_id, unnest(generate_series(gap_start + INTERVAL 1 HOUR, gap_end - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour
  FROM gaps WHERE date_diff('hour', gap_start, gap_end) > 1
),
cur AS (
  SELECT reply_id AS landing_id, CAST(reply_id AS VARCHAR) AS object_key, location_id, CAST(request_date AS DATE) AS business_date,
    '{"response":' || body || '}' AS body
  FROM (SELECT *, row_number() OVER (PARTITION BY location_id, request_date ORDER BY attempt, reply_id) AS rn
        FROM archive_replies
        WHERE attempt BETWEEN 1 AND 5 AND status < 400
          AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)) WHERE rn = 1
),
docs0 AS (
  SELECT *, NOT coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_corrupt FROM cur
),
docs1 AS (SELECT *, CASE WHEN NOT is_corrupt THEN body END AS jbody FROM docs0),
docs AS (
  SELECT *, TRY_CAST(json_extract(hourly, '$.time') AS VARCHAR[]) AS times,
    TRY_CAST(json_extract(hourly, '$.temperature_2m') AS VARCHAR[]) AS a_temperature_2m,
    TRY_CAST(json_extract(hourly, '$.relative_humidity_2m') AS VARCHAR[]) AS a_relative_humidity_2m,
    TRY_CAST(json_extract(hourly, '$.precipitation') AS VARCHAR[]) AS a_precipitation,
    TRY_CAST(json_extract(hourly, '$.rain') AS VARCHAR[]) AS a_rain,
    TRY_CAST(json_extract(hourly, '$.snowfall') AS VARCHAR[]) AS a_snowfall,
    TRY_CAST(json_extract(hourly, '$.wind_speed_10m') AS VARCHAR[]) AS a_wind_speed_10m,
    TRY_CAST(json_extract(hourly, '$.wind_direction_10m') AS VARCHAR[]) AS a_wind_direction_10m,
    TRY_CAST(json_extract(hourly, '$.wind_gusts_10m') AS VARCHAR[]) AS a_wind_gusts_10m,
    TRY_CAST(json_extract(hourly, '$.pressure_msl') AS VARCHAR[]) AS a_pressure_msl,
    TRY_CAST(json_extract(hourly, '$.cloud_cover') AS VARCHAR[]) AS a_cloud_cover,
    TRY_CAST(json_extract(hourly, '$.weather_code') AS VARCHAR[]) AS a_weather_code,
    TRY_CAST(json_extract(hourly, '$.et0_fao_evapotranspiration') AS VARCHAR[]) AS a_et0_fao_evapotranspiration
  FROM (SELECT *, json_extract(jbody, '$.response.hourly') AS hourly FROM docs1)
),
flat AS (
  SELECT d.landing_id, d.object_key, d.location_id AS unit_location, d.business_date AS unit_date,
    CAST(r.i AS INTEGER) AS pos, json_extract_string(d.jbody, '$.location.id') AS location_id,
    d.times[r.i + 1] AS time_text,
    TRY_CAST(d.a_temperature_2m[r.i + 1] AS DOUBLE) AS temperature_2m,
    TRY_CAST(d.a_relative_humidity_2m[r.i + 1] AS DOUBLE) AS relative_humidity_2m,
    TRY_CAST(d.a_precipitation[r.i + 1] AS DOUBLE) AS precipitation,
    TRY_CAST(d.a_rain[r.i + 1] AS DOUBLE) AS rain,
    TRY_CAST(d.a_snowfall[r.i + 1] AS DOUBLE) AS snowfall,
    TRY_CAST(d.a_wind_speed_10m[r.i + 1] AS DOUBLE) AS wind_speed_10m,
    TRY_CAST(d.a_wind_direction_10m[r.i + 1] AS DOUBLE) AS wind_direction_10m,
    TRY_CAST(d.a_wind_gusts_10m[r.i + 1] AS DOUBLE) AS wind_gusts_10m,
    TRY_CAST(d.a_pressure_msl[r.i + 1] AS DOUBLE) AS pressure_msl,
    TRY_CAST(d.a_cloud_cover[r.i + 1] AS DOUBLE) AS cloud_cover,
    TRY_CAST(d.a_weather_code[r.i + 1] AS DOUBLE) AS weather_code,
    TRY_CAST(d.a_et0_fao_evapotranspiration[r.i + 1] AS DOUBLE) AS et0_fao_evapotranspiration,
    list_contains(json_keys(d.hourly), 'temperature_2m') AS has_temperature
  FROM docs d, range(0, len(d.times)) AS r(i)
  WHERE NOT d.is_corrupt AND d.times IS NOT NULL
),
timed AS (SELECT *, coalesce(timezone('UTC', try_strptime(regexp_replace(time_text, 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M%z', '%Y-%m-%dT%H:%M:%S%z'])), try_strptime(time_text, ['%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S'])) AS "timestamp" FROM flat),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY landing_id, "timestamp" ORDER BY pos) AS rn FROM timed
  ) WHERE rn = 1
),
gate AS (
  SELECT landing_id, object_key, CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) FILTER (WHERE temperature_2m IS NULL OR NOT has_temperature) AS BIGINT) AS null_temps
  FROM kept GROUP BY 1, 2
),
outcome AS (
  SELECT d.landing_id, d.object_key, d.location_id, d.business_date,
    CASE
      WHEN d.is_corrupt THEN 'unparseable'
      WHEN d.hourly IS NULL OR json_type(d.hourly) <> 'OBJECT' OR len(json_keys(d.hourly)) = 0 THEN 'empty'
      WHEN json_extract(d.hourly, '$.time') IS NULL THEN 'no_time'
      WHEN list_bool_or(list_transform(json_keys(d.hourly),
             lambda k: coalesce(json_array_length(json_extract(d.hourly, '$."' || k || '"')), -1)
                  <> json_array_length(json_extract(d.hourly, '$.time')))) THEN 'unequal_lengths'
      WHEN g.null_temps > 0.5 * g."rows" THEN 'temperature_nulls'
      WHEN g."rows" IS NULL AND NOT list_contains(json_keys(d.hourly), 'temperature_2m') THEN 'temperature_nulls'
    END AS reason
  FROM docs d LEFT JOIN gate g USING (landing_id)
),
prepared AS (
  SELECT v.location_id, v.business_date, k."timestamp",
  k.temperature_2m AS temperature_c, k.temperature_2m * 9.0 / 5.0 + 32.0 AS temperature_f,
  k.relative_humidity_2m AS humidity_pct, k.precipitation AS precipitation_mm, k.precipitation / 25.4 AS precipitation_in,
  k.rain AS rain_mm, k.rain / 25.4 AS rain_in, k.snowfall AS snowfall_cm, k.snowfall / 2.54 AS snowfall_in,
  k.wind_speed_10m AS wind_speed_kmh, k.wind_speed_10m * 0.621371 AS wind_speed_mph, k.wind_speed_10m / 3.6 AS wind_speed_ms,
  k.wind_direction_10m AS wind_direction_deg, k.wind_gusts_10m AS wind_gusts_kmh, k.wind_gusts_10m * 0.621371 AS wind_gusts_mph,
  k.pressure_msl AS pressure_hpa, k.pressure_msl * 0.02953 AS pressure_inhg, k.cloud_cover AS cloud_cover_pct,
  CASE WHEN k.weather_code = floor(k.weather_code) THEN TRY_CAST(k.weather_code AS INTEGER) END AS weather_code,
  k.et0_fao_evapotranspiration AS et0_mm, k.et0_fao_evapotranspiration / 25.4 AS et0_in
FROM kept k JOIN outcome v USING (landing_id) WHERE v.reason IS NULL
)
SELECT * FROM state
UNION ALL
SELECT p.* EXCLUDE (business_date), TIMESTAMP '2025-06-01 00:00:00' AS ingested_at
FROM prepared p JOIN holes h ON h.location_id = p.location_id AND h.hour = date_trunc('hour', p."timestamp")
WHERE CAST(p."timestamp" AS DATE) = p.business_date
