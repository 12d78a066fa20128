-- dedupe_first: DuckDB statement of the result, over the input tables as views.
WITH cur AS (
  SELECT object_key, landing_id, timezone('UTC', landed_at) AS landed_at, body, landings,
    nullif(regexp_extract(object_key, 'location=([^/]+)/', 1), '') AS location_id,
    CAST(try_strptime(nullif(regexp_extract(object_key, '/([0-9]{8})\.[A-Za-z]+$', 1), ''), '%Y%m%d') AS DATE) AS business_date
  FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, landing_id DESC) AS rn,
          CAST(count(*) OVER (PARTITION BY object_key) AS BIGINT) AS landings
        FROM bronze_landings) WHERE rn = 1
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
)
SELECT object_key, pos, "timestamp" FROM kept
