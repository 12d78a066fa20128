-- bronze_current: DuckDB statement of the result, over the input tables as views.
WITH cur AS (
  SELECT object_key, landing_id, timezone('UTC', landed_at) AS landed_at, body, landings,
    nullif(regexp_extract(object_key, 'location=([^/]+)/', 1), '') AS location_id,
    CAST(try_strptime(nullif(regexp_extract(object_key, '/([0-9]{8})\.[A-Za-z]+$', 1), ''), '%Y%m%d') AS DATE) AS business_date
  FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, landing_id DESC) AS rn,
          CAST(count(*) OVER (PARTITION BY object_key) AS BIGINT) AS landings
        FROM bronze_landings) WHERE rn = 1
)
SELECT object_key, landing_id, landed_at, location_id, business_date, landings FROM cur
