-- layer_inventory: DuckDB statement of the result, over the input tables as views.
WITH b AS (
  SELECT DISTINCT nullif(regexp_extract(object_key, 'location=([^/]+)/', 1), '') AS location_id, CAST(try_strptime(nullif(regexp_extract(object_key, '/([0-9]{8})\.[A-Za-z]+$', 1), ''), '%Y%m%d') AS DATE) AS business_date FROM bronze_landings
),
silver_units AS (
  SELECT DISTINCT nullif(regexp_extract(file_key, 'location=([^/]+)/', 1), '') AS location_id, CAST(try_strptime(nullif(regexp_extract(file_key, '/([0-9]{8})\.[A-Za-z]+$', 1), ''), '%Y%m%d') AS DATE) AS business_date
  FROM silver_obs
)
SELECT 'bronze' AS layer, business_date, CAST(count(*) AS BIGINT) AS units FROM b WHERE business_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'silver' AS layer, business_date, CAST(count(*) AS BIGINT) AS units FROM silver_units WHERE business_date IS NOT NULL GROUP BY 2
