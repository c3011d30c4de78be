-- Weighted value per mode, one column per quarter.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
)
SELECT mode,
  sum(CASE WHEN quarter = 1 THEN wgt_factor * shipmt_value END) AS q1_value,
  sum(CASE WHEN quarter = 2 THEN wgt_factor * shipmt_value END) AS q2_value,
  sum(CASE WHEN quarter = 3 THEN wgt_factor * shipmt_value END) AS q3_value,
  sum(CASE WHEN quarter = 4 THEN wgt_factor * shipmt_value END) AS q4_value,
  sum(CASE WHEN quarter IN (1, 2, 3, 4) THEN wgt_factor * shipmt_value END) AS year_value
FROM cur GROUP BY mode ORDER BY mode
