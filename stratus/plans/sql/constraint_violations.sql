-- constraint_violations: DuckDB statement of the result, over the input tables as views.
WITH d AS (
  SELECT location_id, timezone('UTC', "timestamp") AS "timestamp", count(*) AS copies
  FROM gold_obs
  GROUP BY location_id, "timestamp", temperature_c, temperature_f, humidity_pct, precipitation_mm, precipitation_in, rain_mm, rain_in, snowfall_cm, snowfall_in, wind_speed_kmh, wind_speed_mph, wind_speed_ms, wind_direction_deg, wind_gusts_kmh, wind_gusts_mph, pressure_hpa, pressure_inhg, cloud_cover_pct, weather_code, et0_mm, et0_in, ingested_at
),
dup AS (
  SELECT 'duplicate_key' AS kind, location_id, "timestamp", CAST(sum(copies) AS BIGINT) AS "rows",
    CAST(count(*) AS BIGINT) AS distinct_rows
  FROM d GROUP BY location_id, "timestamp" HAVING sum(copies) > 1
),
unk AS (
  SELECT 'unknown_location' AS kind, location_id, CAST(NULL AS TIMESTAMP) AS "timestamp",
    CAST(count(*) AS BIGINT) AS "rows", CAST(NULL AS BIGINT) AS distinct_rows
  FROM gold_obs WHERE location_id NOT IN (SELECT location_id FROM site_catalog)
  GROUP BY location_id
)
SELECT * FROM dup UNION ALL SELECT * FROM unk
