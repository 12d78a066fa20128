-- catalog_update_violations: DuckDB statement of the result, over the input tables as views.
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY update_id ORDER BY received_at) AS rn0 FROM site_updates) WHERE rn0 = 1),
judged AS (
  SELECT *, CASE
      WHEN name IS NULL THEN 'null_name'
      WHEN latitude IS NULL OR longitude IS NULL THEN 'null_coordinates'
      WHEN timezone IS NULL THEN 'null_timezone'
      WHEN NOT (latitude BETWEEN -90 AND 90) THEN 'latitude_range'
      WHEN NOT (longitude BETWEEN -180 AND 180) THEN 'longitude_range'
    END AS reason
  FROM u
)
SELECT update_id, location_id, reason FROM judged WHERE reason IS NOT NULL
