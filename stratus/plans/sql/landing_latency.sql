-- landing_latency: DuckDB statement of the result, over the input tables as views.
WITH cur AS (
  SELECT object_key, timezone('UTC', landed_at) AS landed_at, landings,
    CAST(try_strptime(nullif(regexp_extract(object_key, '/([0-9]{8})\.[A-Za-z]+$', 1), ''), '%Y%m%d') AS DATE) AS business_date
  FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, landing_id DESC) AS rn,
          CAST(count(*) OVER (PARTITION BY object_key) AS BIGINT) AS landings
        FROM bronze_landings) WHERE rn = 1
)
SELECT business_date, CAST(count(*) AS BIGINT) AS units,
  avg(epoch_us(landed_at) - epoch_us(CAST(business_date + 1 AS TIMESTAMP))) / 3.6e9 AS avg_delay_hours,
  max(epoch_us(landed_at) - epoch_us(CAST(business_date + 1 AS TIMESTAMP))) / 3.6e9 AS max_delay_hours,
  CAST(sum(landings) - count(*) AS BIGINT) AS rerun_landings
FROM cur WHERE business_date IS NOT NULL GROUP BY 1
