-- Unweighted shipments per cleaned hazmat code; the NULL group counts 0.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
)
SELECT upper(trim(hazmat)) AS hazmat, count(upper(trim(hazmat))) AS n_records
FROM cur GROUP BY 1 ORDER BY n_records, hazmat
