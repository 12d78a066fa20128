-- missing_units: DuckDB statement of the result, over the input tables as views.
WITH cat AS (SELECT location_id FROM site_catalog),
listed AS (
  SELECT DISTINCT r.run_key, trim(x.id) AS location_id
  FROM collect_runs r, unnest(string_split(r.target_ids, ',')) AS x(id)
  WHERE r.target_ids IS NOT NULL
),
targets AS (
  SELECT run_key, location_id FROM listed
  WHERE location_id <> '' AND location_id IN (SELECT location_id FROM cat)
  UNION ALL
  SELECT r.run_key, c.location_id FROM collect_runs r CROSS JOIN cat c WHERE r.target_ids IS NULL
),
manifest AS (
  SELECT t.run_key, r.run_id, t.location_id, CAST(timezone('UTC', r.logical_time) AS DATE) - 1 AS business_date
  FROM targets t JOIN collect_runs r USING (run_key)
),
manifest_keys AS (
  SELECT *, 'wx_hourly_bronze/location=' || location_id || '/' || strftime(business_date, '%Y') || '/'
            || strftime(business_date, '%Y%m%d') || '.json' AS bronze_key,
         'wx_hourly_silver/location=' || location_id || '/' || strftime(business_date, '%Y') || '/'
            || strftime(business_date, '%Y%m%d') || '.parquet' AS silver_key
  FROM manifest
),
presence AS (
  SELECT m.*, m.bronze_key IN (SELECT object_key FROM bronze_landings) AS in_bronze,
    m.silver_key IN (SELECT file_key FROM silver_obs) AS in_silver
  FROM manifest_keys m
),
per_unit AS (
  SELECT location_id, business_date, CAST(count(*) AS BIGINT) AS runs, bool_or(in_bronze) AS in_bronze,
    bool_or(in_silver) AS in_silver
  FROM presence GROUP BY 1, 2
)
SELECT 'bronze' AS layer, location_id, business_date, runs FROM per_unit WHERE NOT in_bronze
UNION ALL
SELECT 'silver' AS layer, location_id, business_date, runs FROM per_unit WHERE NOT in_silver
