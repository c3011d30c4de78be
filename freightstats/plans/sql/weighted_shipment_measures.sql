-- Per current row, its weighted contributions.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
)
SELECT shipmt_id, mode,
  wgt_factor * shipmt_value AS weighted_value,
  wgt_factor * shipmt_wght / 2000 AS weighted_tons,
  wgt_factor * shipmt_wght / 2000 * shipmt_dist_routed AS weighted_ton_miles,
  wgt_factor * shipmt_dist_routed AS weighted_miles
FROM cur
