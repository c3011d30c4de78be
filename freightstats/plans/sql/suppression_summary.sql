-- Rows and weight share with withheld, range or missing codes.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
),
tot AS (SELECT sum(wgt_factor) AS w FROM cur),
cat AS (
  SELECT 'orig_state' AS column_name, 'withheld' AS category, wgt_factor FROM cur WHERE orig_state = 0
  UNION ALL SELECT 'orig_cfs_area', 'withheld', wgt_factor FROM cur WHERE orig_cfs_area LIKE '%-00000'
  UNION ALL SELECT 'mode', 'withheld', wgt_factor FROM cur WHERE mode = 0
  UNION ALL SELECT 'sctg', 'withheld', wgt_factor FROM cur WHERE sctg = '00'
  UNION ALL SELECT 'sctg', 'range', wgt_factor FROM cur WHERE sctg LIKE '%-%'
  UNION ALL SELECT 'sctg', 'missing', wgt_factor FROM cur WHERE sctg IS NULL
)
SELECT column_name, category, count(*) AS n_rows,
  coalesce(sum(wgt_factor), 0) / NULLIF(any_value(tot.w), 0) AS weight_share
FROM cat, tot GROUP BY 1, 2
