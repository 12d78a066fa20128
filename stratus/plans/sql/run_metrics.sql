-- run_metrics: DuckDB statement of the result, over the input tables as views.
WITH cur AS (
  SELECT object_key, landing_id, timezone('UTC', landed_at) AS landed_at, body, landings,
    nullif(regexp_extract(object_key, 'location=([^/]+)/', 1), '') AS location_id,
    CAST(try_strptime(nullif(regexp_extract(object_key, '/([0-9]{8})\.[A-Za-z]+$', 1), ''), '%Y%m%d') AS DATE) AS business_date
  FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, landing_id DESC) AS rn,
          CAST(count(*) OVER (PARTITION BY object_key) AS BIGINT) AS landings
        FROM bronze_landings) WHERE rn = 1
),
silver_units AS (
  SELECT DISTINCT nullif(regexp_extract(file_key, 'location=([^/]+)/', 1), '') AS location_id, CAST(try_strptime(nullif(regexp_extract(file_key, '/([0-9]{8})\.[A-Za-z]+$', 1), ''), '%Y%m%d') AS DATE) AS business_date
  FROM silver_obs
),
pending AS (SELECT c.* FROM cur c ANTI JOIN silver_units s USING (location_id, business_date)),
docs0 AS (
  SELECT *, NOT coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_corrupt FROM pending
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
prepared AS (SELECT v.location_id, v.business_date, k."timestamp" FROM kept k JOIN outcome v USING (landing_id) WHERE v.reason IS NULL),
w AS (
  SELECT file_key, min(location_id) AS location_id, count(DISTINCT location_id) AS nloc,
    CAST(count(*) - count("timestamp") AS BIGINT) AS null_time_rows, CAST(count("timestamp") AS BIGINT) AS silver_rows,
    min(timezone('UTC', "timestamp")) AS window_start, max(timezone('UTC', "timestamp")) AS window_end
  FROM silver_obs GROUP BY 1
),
elig AS (
  SELECT * FROM w WHERE nloc = 1 AND null_time_rows = 0 AND location_id IN (SELECT location_id FROM site_catalog)
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY location_id, "timestamp"
    ORDER BY ingested_at DESC,
      CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END DESC NULLS LAST,
      coalesce(isnan(temperature_c), false) DESC,
      temperature_f DESC NULLS LAST, humidity_pct DESC NULLS LAST, precipitation_mm DESC NULLS LAST, rain_mm DESC NULLS LAST, snowfall_cm DESC NULLS LAST, wind_speed_kmh DESC NULLS LAST, wind_gusts_kmh DESC NULLS LAST, pressure_hpa DESC NULLS LAST, cloud_cover_pct DESC NULLS LAST) AS rn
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
daily_agg AS (
  SELECT location_id, CAST("timestamp" AS DATE) AS "date",
    avg(temperature_c) AS avg_temp_c, min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c,
    avg(temperature_f) AS avg_temp_f, stddev_samp(temperature_c) AS stddev_temp_c,
    sum(precipitation_mm) AS total_precip_mm, max(precipitation_mm) AS max_hourly_precip_mm,
    sum(rain_mm) AS total_rain_mm, sum(snowfall_cm) AS total_snowfall_cm,
    avg(humidity_pct) AS avg_humidity_pct, max(wind_speed_kmh) AS max_wind_kmh,
    avg(wind_speed_kmh) AS avg_wind_kmh, max(wind_gusts_kmh) AS max_gusts_kmh,
    avg(pressure_hpa) AS avg_pressure_hpa, avg(cloud_cover_pct) AS avg_cloud_cover_pct,
    CAST(count(*) AS BIGINT) AS hourly_records, CAST(count(temperature_c) AS BIGINT) AS valid_temp_records
  FROM state GROUP BY 1, 2
),
daily AS (
  SELECT a.location_id, c.name AS location_name, c.country, c.latitude, c.longitude, a."date",
    a.avg_temp_c, a.min_temp_c, a.max_temp_c, a.avg_temp_f, a.stddev_temp_c, a.total_precip_mm,
    a.max_hourly_precip_mm, a.total_rain_mm, a.total_snowfall_cm, a.avg_humidity_pct, a.max_wind_kmh,
    a.avg_wind_kmh, a.max_gusts_kmh, a.avg_pressure_hpa, a.avg_cloud_cover_pct, a.hourly_records,
    a.valid_temp_records
  FROM daily_agg a JOIN site_catalog c USING (location_id)
),
hot AS (
  SELECT location_id, "date", avg_temp_c,
    "date" - CAST(row_number() OVER (PARTITION BY location_id ORDER BY "date") AS INTEGER) AS run
  FROM daily WHERE avg_temp_c > 35
),
heatwaves AS (
  SELECT location_id, min("date") AS start_date, max("date") AS end_date,
    CAST(count(*) AS INTEGER) AS consecutive_days, max(avg_temp_c) AS peak_temp_c,
    CAST(round(CAST(avg(avg_temp_c) AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean_temp_c
  FROM hot GROUP BY location_id, run HAVING count(*) >= 3
),
counts AS (
  SELECT 'daily_summary' AS relation, CAST(count(*) AS BIGINT) AS row_count FROM daily
  UNION ALL SELECT 'monthly_summary', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT location_id, date_trunc('month', "date") FROM daily)
  UNION ALL SELECT 'heatwave_periods', CAST(count(*) AS BIGINT) FROM heatwaves
  UNION ALL SELECT 'heavy_rain_events', CAST(count(*) AS BIGINT) FROM daily WHERE total_precip_mm >= 50
  UNION ALL SELECT 'climate_volatility', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT location_id, date_trunc('month', "date") FROM daily)
  UNION ALL SELECT 'city_comparison', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT location_id, year("date") FROM daily)
)
SELECT 'units_prepared' AS metric, CAST(count(*) AS BIGINT) AS value FROM (SELECT DISTINCT location_id, business_date FROM prepared)
UNION ALL SELECT 'rows_prepared', CAST(count(*) AS BIGINT) FROM prepared
UNION ALL SELECT 'units_rejected', CAST(count(*) AS BIGINT) FROM outcome WHERE reason IS NOT NULL
UNION ALL SELECT 'rows_published', CAST(count(*) AS BIGINT) FROM silver_obs WHERE file_key IN (SELECT file_key FROM elig)
UNION ALL SELECT 'rows_' || relation, row_count FROM counts
