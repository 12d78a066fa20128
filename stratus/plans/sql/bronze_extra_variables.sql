-- bronze_extra_variables: DuckDB statement of the result, over the input tables as views.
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
sound AS (
  SELECT object_key, json_keys(hourly) AS ks FROM docs
  WHERE NOT is_corrupt AND hourly IS NOT NULL AND json_type(hourly) = 'OBJECT' AND len(json_keys(hourly)) > 0
)
SELECT object_key, unnest(list_filter(ks, lambda k: k <> 'time' AND NOT list_contains(['temperature_2m', 'relative_humidity_2m', 'precipitation', 'rain', 'snowfall', 'wind_speed_10m', 'wind_direction_10m', 'wind_gusts_10m', 'pressure_msl', 'cloud_cover', 'weather_code', 'et0_fao_evapotranspiration'], k))) AS variable, 'extra' AS kind FROM sound
UNION ALL
SELECT object_key, unnest(list_filter(['temperature_2m', 'relative_humidity_2m', 'precipitation', 'rain', 'snowfall', 'wind_speed_10m', 'wind_direction_10m', 'wind_gusts_10m', 'pressure_msl', 'cloud_cover', 'weather_code', 'et0_fao_evapotranspiration'], lambda v: NOT list_contains(ks, v))) AS variable, 'missing' AS kind FROM sound
