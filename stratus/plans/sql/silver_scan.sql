-- silver_scan: DuckDB statement of the result, over the input tables as views.
SELECT file_key, CAST(try_strptime(nullif(regexp_extract(file_key, '/([0-9]{8})\.[A-Za-z]+$', 1), ''), '%Y%m%d') AS DATE) AS business_date, location_id,
  timezone('UTC', "timestamp") AS "timestamp",
  temperature_c, temperature_f, humidity_pct, precipitation_mm, precipitation_in, rain_mm, rain_in, snowfall_cm, snowfall_in, wind_speed_kmh, wind_speed_mph, wind_speed_ms, wind_direction_deg, wind_gusts_kmh, wind_gusts_mph, pressure_hpa, pressure_inhg, cloud_cover_pct, TRY_CAST(weather_code AS INTEGER) AS weather_code, et0_mm, et0_in
FROM silver_obs
WHERE CAST(try_strptime(nullif(regexp_extract(file_key, '/([0-9]{8})\.[A-Za-z]+$', 1), ''), '%Y%m%d') AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
