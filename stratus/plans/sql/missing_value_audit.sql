-- missing_value_audit: DuckDB statement of the result, over the input tables as views.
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
)
SELECT location_id, 'temperature_c' AS measure, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(temperature_c) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE isnan(temperature_c)) AS BIGINT) AS nan_values FROM state GROUP BY location_id
UNION ALL
SELECT location_id, 'temperature_f' AS measure, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(temperature_f) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE isnan(temperature_f)) AS BIGINT) AS nan_values FROM state GROUP BY location_id
UNION ALL
SELECT location_id, 'humidity_pct' AS measure, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(humidity_pct) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE isnan(humidity_pct)) AS BIGINT) AS nan_values FROM state GROUP BY location_id
UNION ALL
SELECT location_id, 'precipitation_mm' AS measure, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(precipitation_mm) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE isnan(precipitation_mm)) AS BIGINT) AS nan_values FROM state GROUP BY location_id
UNION ALL
SELECT location_id, 'precipitation_in' AS measure, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(precipitation_in) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE isnan(precipitation_in)) AS BIGINT) AS nan_values FROM state GROUP BY location_id
UNION ALL
SELECT location_id, 'rain_mm' AS measure, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(rain_mm) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE isnan(rain_mm)) AS BIGINT) AS nan_values FROM state GROUP BY location_id
UNION ALL
SELECT location_id, 'rain_in' AS measure, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(rain_in) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE isnan(rain_in)) AS BIGINT) AS nan_values FROM state GROUP BY location_id
UNION ALL
SELECT location_id, 'snowfall_cm' AS measure, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(snowfall_cm) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE isnan(snowfall_cm)) AS BIGINT) AS nan_values FROM state GROUP BY location_id
UNION ALL
SELECT location_id, 'snowfall_in' AS measure, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(snowfall_in) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE isnan(snowfall_in)) AS BIGINT) AS nan_values FROM state GROUP BY location_id
UNION ALL
SELECT location_id, 'wind_speed_kmh' AS measure, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(wind_speed_kmh) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE isnan(wind_speed_kmh)) AS BIGINT) AS nan_values FROM state GROUP BY location_id
UNION ALL
SELECT location_id, 'wind_speed_mph' AS measure, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(wind_speed_mph) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE isnan(wind_speed_mph)) AS BIGINT) AS nan_values FROM state GROUP BY location_id
UNION ALL
SELECT location_id, 'wind_speed_ms' AS measure, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(wind_speed_ms) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE isnan(wind_speed_ms)) AS BIGINT) AS nan_values FROM state GROUP BY location_id
UNION ALL
SELECT location_id, 'wind_direction_deg' AS measure, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(wind_direction_deg) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE isnan(wind_direction_deg)) AS BIGINT) AS nan_values FROM state GROUP BY location_id
UNION ALL
SELECT location_id, 'wind_gusts_kmh' AS measure, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(wind_gusts_kmh) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE isnan(wind_gusts_kmh)) AS BIGINT) AS nan_values FROM state GROUP BY location_id
UNION ALL
SELECT location_id, 'wind_gusts_mph' AS measure, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(wind_gusts_mph) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE isnan(wind_gusts_mph)) AS BIGINT) AS nan_values FROM state GROUP BY location_id
UNION ALL
SELECT location_id, 'pressure_hpa' AS measure, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(pressure_hpa) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE isnan(pressure_hpa)) AS BIGINT) AS nan_values FROM state GROUP BY location_id
UNION ALL
SELECT location_id, 'pressure_inhg' AS measure, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(pressure_inhg) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE isnan(pressure_inhg)) AS BIGINT) AS nan_values FROM state GROUP BY location_id
UNION ALL
SELECT location_id, 'cloud_cover_pct' AS measure, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(cloud_cover_pct) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE isnan(cloud_cover_pct)) AS BIGINT) AS nan_values FROM state GROUP BY location_id
UNION ALL
SELECT location_id, 'weather_code' AS measure, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(weather_code) AS BIGINT) AS non_null, CAST(0 AS BIGINT) AS nan_values FROM state GROUP BY location_id
UNION ALL
SELECT location_id, 'et0_mm' AS measure, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(et0_mm) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE isnan(et0_mm)) AS BIGINT) AS nan_values FROM state GROUP BY location_id
UNION ALL
SELECT location_id, 'et0_in' AS measure, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(et0_in) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE isnan(et0_in)) AS BIGINT) AS nan_values FROM state GROUP BY location_id
