-- publish_gold: DuckDB statement of the result, over the input tables as views.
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
    temperature_c,
    temperature_f,
    humidity_pct,
    precipitation_mm,
    precipitation_in,
    rain_mm,
    rain_in,
    snowfall_cm,
    snowfall_in,
    wind_speed_kmh,
    wind_speed_mph,
    wind_speed_ms,
    wind_direction_deg,
    wind_gusts_kmh,
    wind_gusts_mph,
    pressure_hpa,
    pressure_inhg,
    cloud_cover_pct,
    weather_code,
    et0_mm,
    et0_in,
    timezone('UTC', ingested_at) AS ingested_at
  FROM ranked WHERE rn = 1
),
w AS (
  SELECT file_key, min(location_id) AS location_id, count(DISTINCT location_id) AS nloc,
    CAST(count(*) - count("timestamp") AS BIGINT) AS null_time_rows, CAST(count("timestamp") AS BIGINT) AS silver_rows,
    min(timezone('UTC', "timestamp")) AS window_start, max(timezone('UTC', "timestamp")) AS window_end
  FROM silver_obs GROUP BY 1
),
elig AS (
  SELECT * FROM w WHERE nloc = 1 AND null_time_rows = 0 AND location_id IN (SELECT location_id FROM site_catalog)
),
survivors AS (
  SELECT s.* FROM state s
  WHERE NOT EXISTS (SELECT 1 FROM elig e WHERE e.location_id = s.location_id
                    AND s."timestamp" BETWEEN e.window_start AND e.window_end)
),
ins AS (
  SELECT o.file_key, o.location_id, timezone('UTC', o."timestamp") AS "timestamp",
    o.temperature_c, o.temperature_f, o.humidity_pct, o.precipitation_mm, o.precipitation_in, o.rain_mm, o.rain_in, o.snowfall_cm, o.snowfall_in, o.wind_speed_kmh, o.wind_speed_mph, o.wind_speed_ms, o.wind_direction_deg, o.wind_gusts_kmh, o.wind_gusts_mph, o.pressure_hpa, o.pressure_inhg, o.cloud_cover_pct, CAST(o.weather_code AS INTEGER) AS weather_code, o.et0_mm, o.et0_in
  FROM silver_obs o JOIN elig e USING (file_key)
),
ins_kept AS (
  SELECT * FROM ins i
  WHERE NOT EXISTS (SELECT 1 FROM elig e WHERE e.location_id = i.location_id AND e.file_key > i.file_key
                    AND i."timestamp" BETWEEN e.window_start AND e.window_end)
)
SELECT location_id, "timestamp", temperature_c, temperature_f, humidity_pct, precipitation_mm, precipitation_in, rain_mm, rain_in, snowfall_cm, snowfall_in, wind_speed_kmh, wind_speed_mph, wind_speed_ms, wind_direction_deg, wind_gusts_kmh, wind_gusts_mph, pressure_hpa, pressure_inhg, cloud_cover_pct, weather_code, et0_mm, et0_in, ingested_at FROM survivors
UNION ALL
SELECT location_id, "timestamp", temperature_c, temperature_f, humidity_pct, precipitation_mm, precipitation_in, rain_mm, rain_in, snowfall_cm, snowfall_in, wind_speed_kmh, wind_speed_mph, wind_speed_ms, wind_direction_deg, wind_gusts_kmh, wind_gusts_mph, pressure_hpa, pressure_inhg, cloud_cover_pct, weather_code, et0_mm, et0_in, TIMESTAMP '2025-06-01 00:00:00' AS ingested_at FROM ins_kept
