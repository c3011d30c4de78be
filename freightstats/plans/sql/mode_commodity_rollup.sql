-- Value by mode and commodity, per mode, and overall.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
)
SELECT 'mode_sctg' AS level, mode, sctg, count(shipmt_id) AS n_records, sum(wgt_factor * shipmt_value) AS total_value
FROM cur GROUP BY mode, sctg
UNION ALL
SELECT 'mode', mode, NULL, count(shipmt_id), sum(wgt_factor * shipmt_value) FROM cur GROUP BY mode
UNION ALL
SELECT 'all', NULL, NULL, count(shipmt_id), sum(wgt_factor * shipmt_value) FROM cur
