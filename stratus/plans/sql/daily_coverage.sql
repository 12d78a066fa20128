-- daily_coverage: DuckDB statement of the result, over the input tables as views.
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
)
SELECT CAST("timestamp" AS DATE) AS "date", CAST(count(DISTINCT location_id) AS BIGINT) AS locations,
  CAST(count(*) AS BIGINT) AS observations
FROM state GROUP BY 1
