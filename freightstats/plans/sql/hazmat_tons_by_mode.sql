-- Hazardous tonnage and value per mode and class.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
)
SELECT mode, upper(trim(hazmat)) AS hazmat, count(shipmt_id) AS n_records,
  sum(wgt_factor * shipmt_wght / 2000) AS total_tons, sum(wgt_factor * shipmt_value) AS total_value
FROM cur WHERE upper(trim(hazmat)) <> 'N'
GROUP BY 1, 2 ORDER BY 1, 2
