-- silver_gold_reconcile: DuckDB statement of the result, over the input tables as views.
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
w AS (
  SELECT file_key, min(location_id) AS location_id, count(DISTINCT location_id) AS nloc,
    CAST(count(*) - count("timestamp") AS BIGINT) AS null_time_rows, CAST(count("timestamp") AS BIGINT) AS silver_rows,
    min(timezone('UTC', "timestamp")) AS window_start, max(timezone('UTC', "timestamp")) AS window_end
  FROM silver_obs GROUP BY 1
),
elig AS (
  SELECT * FROM w WHERE nloc = 1 AND null_time_rows = 0 AND location_id IN (SELECT location_id FROM site_catalog)
),
gr AS (
  SELECT w.file_key, CAST(count(*) AS BIGINT) AS gold_rows
  FROM w JOIN state s ON s.location_id = w.location_id AND s."timestamp" BETWEEN w.window_start AND w.window_end
  GROUP BY 1
),
mt AS (
  SELECT o.file_key, CAST(count(*) AS BIGINT) AS matched,
    CAST(count(*) FILTER (WHERE o.temperature_c IS NOT DISTINCT FROM s.temperature_c AND o.temperature_f IS NOT DISTINCT FROM s.temperature_f AND o.humidity_pct IS NOT DISTINCT FROM s.humidity_pct AND o.precipitation_mm IS NOT DISTINCT FROM s.precipitation_mm AND o.precipitation_in IS NOT DISTINCT FROM s.precipitation_in AND o.rain_mm IS NOT DISTINCT FROM s.rain_mm AND o.rain_in IS NOT DISTINCT FROM s.rain_in AND o.snowfall_cm IS NOT DISTINCT FROM s.snowfall_cm AND o.snowfall_in IS NOT DISTINCT FROM s.snowfall_in AND o.wind_speed_kmh IS NOT DISTINCT FROM s.wind_speed_kmh AND o.wind_speed_mph IS NOT DISTINCT FROM s.wind_speed_mph AND o.wind_speed_ms IS NOT DISTINCT FROM s.wind_speed_ms AND o.wind_direction_deg IS NOT DISTINCT FROM s.wind_direction_deg AND o.wind_gusts_kmh IS NOT DISTINCT FROM s.wind_gusts_kmh AND o.wind_gusts_mph IS NOT DISTINCT FROM s.wind_gusts_mph AND o.pressure_hpa IS NOT DISTINCT FROM s.pressure_hpa AND o.pressure_inhg IS NOT DISTINCT FROM s.pressure_inhg AND o.cloud_cover_pct IS NOT DISTINCT FROM s.cloud_cover_pct AND CAST(o.weather_code AS INTEGER) IS NOT DISTINCT FROM s.weather_code AND o.et0_mm IS NOT DISTINCT FROM s.et0_mm AND o.et0_in IS NOT DISTINCT FROM s.et0_in) AS BIGINT) AS equal
  FROM silver_obs o JOIN state s ON s.location_id = o.location_id AND s."timestamp" = timezone('UTC', o."timestamp")
  WHERE o."timestamp" IS NOT NULL
  GROUP BY 1
)
SELECT w.file_key, w.location_id, w.silver_rows, w.null_time_rows, w.window_start, w.window_end,
  coalesce(gr.gold_rows, 0) AS gold_rows, coalesce(mt.matched, 0) AS matched, coalesce(mt.equal, 0) AS equal
FROM w LEFT JOIN gr USING (file_key) LEFT JOIN mt USING (file_key)
