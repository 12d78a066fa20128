-- city_comparison: DuckDB statement of the result, over the input tables as views.
WITH ranked AS (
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
)
SELECT location_id, location_name, country, CAST(year("date") AS INTEGER) AS "year",
  CAST(round(CAST(avg(avg_temp_c) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_temp_c,
  CAST(round(CAST(sum(total_precip_mm) AS DECIMAL(38,10)), 1) AS DOUBLE) AS total_precip_mm,
  CAST(round(CAST(max(max_temp_c) AS DECIMAL(38,10)), 2) AS DOUBLE) AS max_temp_c,
  CAST(round(CAST(min(min_temp_c) AS DECIMAL(38,10)), 2) AS DOUBLE) AS min_temp_c,
  CAST(round(CAST(stddev_samp(avg_temp_c) AS DECIMAL(38,10)), 3) AS DOUBLE) AS stddev_temp_c,
  CAST(count(*) FILTER (WHERE max_temp_c > 35) AS INTEGER) AS heatwave_days,
  CAST(count(*) FILTER (WHERE total_precip_mm >= 50) AS INTEGER) AS heavy_rain_days
FROM daily GROUP BY 1, 2, 3, 4
