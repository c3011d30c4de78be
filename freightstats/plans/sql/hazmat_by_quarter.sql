-- Unweighted shipments per quarter and cleaned hazmat code.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
)
SELECT quarter, upper(trim(hazmat)) AS hazmat, count(quarter) AS n_records
FROM cur GROUP BY 1, 2 ORDER BY n_records, quarter, hazmat
