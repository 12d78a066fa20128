-- conversion_consistency: DuckDB statement of the result, over the input tables as views.
SELECT * FROM (
SELECT 'temperature_f' AS "column", CAST(count(*) FILTER (WHERE NOT (((temperature_f IS NULL OR isnan(temperature_f)) AND ((temperature_c * 9.0 / 5.0 + 32.0) IS NULL OR isnan((temperature_c * 9.0 / 5.0 + 32.0)))) OR (NOT (temperature_f IS NULL OR isnan(temperature_f)) AND NOT ((temperature_c * 9.0 / 5.0 + 32.0) IS NULL OR isnan((temperature_c * 9.0 / 5.0 + 32.0))) AND abs(temperature_f - (temperature_c * 9.0 / 5.0 + 32.0)) <= 1e-9 * greatest(abs(temperature_f), abs(temperature_c * 9.0 / 5.0 + 32.0))))) AS BIGINT) AS "rows" FROM gold_obs
UNION ALL
SELECT 'precipitation_in' AS "column", CAST(count(*) FILTER (WHERE NOT (((precipitation_in IS NULL OR isnan(precipitation_in)) AND ((precipitation_mm / 25.4) IS NULL OR isnan((precipitation_mm / 25.4)))) OR (NOT (precipitation_in IS NULL OR isnan(precipitation_in)) AND NOT ((precipitation_mm / 25.4) IS NULL OR isnan((precipitation_mm / 25.4))) AND abs(precipitation_in - (precipitation_mm / 25.4)) <= 1e-9 * greatest(abs(precipitation_in), abs(precipitation_mm / 25.4))))) AS BIGINT) AS "rows" FROM gold_obs
UNION ALL
SELECT 'rain_in' AS "column", CAST(count(*) FILTER (WHERE NOT (((rain_in IS NULL OR isnan(rain_in)) AND ((rain_mm / 25.4) IS NULL OR isnan((rain_mm / 25.4)))) OR (NOT (rain_in IS NULL OR isnan(rain_in)) AND NOT ((rain_mm / 25.4) IS NULL OR isnan((rain_mm / 25.4))) AND abs(rain_in - (rain_mm / 25.4)) <= 1e-9 * greatest(abs(rain_in), abs(rain_mm / 25.4))))) AS BIGINT) AS "rows" FROM gold_obs
UNION ALL
SELECT 'snowfall_in' AS "column", CAST(count(*) FILTER (WHERE NOT (((snowfall_in IS NULL OR isnan(snowfall_in)) AND ((snowfall_cm / 2.54) IS NULL OR isnan((snowfall_cm / 2.54)))) OR (NOT (snowfall_in IS NULL OR isnan(snowfall_in)) AND NOT ((snowfall_cm / 2.54) IS NULL OR isnan((snowfall_cm / 2.54))) AND abs(snowfall_in - (snowfall_cm / 2.54)) <= 1e-9 * greatest(abs(snowfall_in), abs(snowfall_cm / 2.54))))) AS BIGINT) AS "rows" FROM gold_obs
UNION ALL
SELECT 'wind_speed_mph' AS "column", CAST(count(*) FILTER (WHERE NOT (((wind_speed_mph IS NULL OR isnan(wind_speed_mph)) AND ((wind_speed_kmh * 0.621371) IS NULL OR isnan((wind_speed_kmh * 0.621371)))) OR (NOT (wind_speed_mph IS NULL OR isnan(wind_speed_mph)) AND NOT ((wind_speed_kmh * 0.621371) IS NULL OR isnan((wind_speed_kmh * 0.621371))) AND abs(wind_speed_mph - (wind_speed_kmh * 0.621371)) <= 1e-9 * greatest(abs(wind_speed_mph), abs(wind_speed_kmh * 0.621371))))) AS BIGINT) AS "rows" FROM gold_obs
UNION ALL
SELECT 'wind_speed_ms' AS "column", CAST(count(*) FILTER (WHERE NOT (((wind_speed_ms IS NULL OR isnan(wind_speed_ms)) AND ((wind_speed_kmh / 3.6) IS NULL OR isnan((wind_speed_kmh / 3.6)))) OR (NOT (wind_speed_ms IS NULL OR isnan(wind_speed_ms)) AND NOT ((wind_speed_kmh / 3.6) IS NULL OR isnan((wind_speed_kmh / 3.6))) AND abs(wind_speed_ms - (wind_speed_kmh / 3.6)) <= 1e-9 * greatest(abs(wind_speed_ms), abs(wind_speed_kmh / 3.6))))) AS BIGINT) AS "rows" FROM gold_obs
UNION ALL
SELECT 'wind_gusts_mph' AS "column", CAST(count(*) FILTER (WHERE NOT (((wind_gusts_mph IS NULL OR isnan(wind_gusts_mph)) AND ((wind_gusts_kmh * 0.621371) IS NULL OR isnan((wind_gusts_kmh * 0.621371)))) OR (NOT (wind_gusts_mph IS NULL OR isnan(wind_gusts_mph)) AND NOT ((wind_gusts_kmh * 0.621371) IS NULL OR isnan((wind_gusts_kmh * 0.621371))) AND abs(wind_gusts_mph - (wind_gusts_kmh * 0.621371)) <= 1e-9 * greatest(abs(wind_gusts_mph), abs(wind_gusts_kmh * 0.621371))))) AS BIGINT) AS "rows" FROM gold_obs
UNION ALL
SELECT 'pressure_inhg' AS "column", CAST(count(*) FILTER (WHERE NOT (((pressure_inhg IS NULL OR isnan(pressure_inhg)) AND ((pressure_hpa * 0.02953) IS NULL OR isnan((pressure_hpa * 0.02953)))) OR (NOT (pressure_inhg IS NULL OR isnan(pressure_inhg)) AND NOT ((pressure_hpa * 0.02953) IS NULL OR isnan((pressure_hpa * 0.02953))) AND abs(pressure_inhg - (pressure_hpa * 0.02953)) <= 1e-9 * greatest(abs(pressure_inhg), abs(pressure_hpa * 0.02953))))) AS BIGINT) AS "rows" FROM gold_obs
UNION ALL
SELECT 'et0_in' AS "column", CAST(count(*) FILTER (WHERE NOT (((et0_in IS NULL OR isnan(et0_in)) AND ((et0_mm / 25.4) IS NULL OR isnan((et0_mm / 25.4)))) OR (NOT (et0_in IS NULL OR isnan(et0_in)) AND NOT ((et0_mm / 25.4) IS NULL OR isnan((et0_mm / 25.4))) AND abs(et0_in - (et0_mm / 25.4)) <= 1e-9 * greatest(abs(et0_in), abs(et0_mm / 25.4))))) AS BIGINT) AS "rows" FROM gold_obs
) WHERE "rows" > 0
