-- daily_summary_nan_mode: DuckDB statement of the result, over the input tables as views.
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
    coalesce(temperature_c, 'NaN'::DOUBLE) AS temperature_c,
    coalesce(temperature_f, 'NaN'::DOUBLE) AS temperature_f,
    coalesce(humidity_pct, 'NaN'::DOUBLE) AS humidity_pct,
    coalesce(precipitation_mm, 'NaN'::DOUBLE) AS precipitation_mm,
    coalesce(precipitation_in, 'NaN'::DOUBLE) AS precipitation_in,
    coalesce(rain_mm, 'NaN'::DOUBLE) AS rain_mm,
    coalesce(rain_in, 'NaN'::DOUBLE) AS rain_in,
    coalesce(snowfall_cm, 'NaN'::DOUBLE) AS snowfall_cm,
    coalesce(snowfall_in, 'NaN'::DOUBLE) AS snowfall_in,
    coalesce(wind_speed_kmh, 'NaN'::DOUBLE) AS wind_speed_kmh,
    coalesce(wind_speed_mph, 'NaN'::DOUBLE) AS wind_speed_mph,
    coalesce(wind_speed_ms, 'NaN'::DOUBLE) AS wind_speed_ms,
    coalesce(wind_direction_deg, 'NaN'::DOUBLE) AS wind_direction_deg,
    coalesce(wind_gusts_kmh, 'NaN'::DOUBLE) AS wind_gusts_kmh,
    coalesce(wind_gusts_mph, 'NaN'::DOUBLE) AS wind_gusts_mph,
    coalesce(pressure_hpa, 'NaN'::DOUBLE) AS pressure_hpa,
    coalesce(pressure_inhg, 'NaN'::DOUBLE) AS pressure_inhg,
    coalesce(cloud_cover_pct, 'NaN'::DOUBLE) AS cloud_cover_pct,
    weather_code,
    coalesce(et0_mm, 'NaN'::DOUBLE) AS et0_mm,
    coalesce(et0_in, 'NaN'::DOUBLE) AS et0_in,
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
SELECT * FROM daily
