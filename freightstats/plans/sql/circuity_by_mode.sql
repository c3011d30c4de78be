-- Weighted routed over great-circle miles per mode.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
)
SELECT mode, count(*) AS n_used,
  sum(wgt_factor * shipmt_dist_routed) / NULLIF(sum(wgt_factor * shipmt_dist_gc), 0) AS circuity,
  count(*) FILTER (WHERE shipmt_dist_routed < shipmt_dist_gc) AS short_routes
FROM cur
WHERE wgt_factor IS NOT NULL AND shipmt_dist_routed IS NOT NULL
  AND shipmt_dist_gc IS NOT NULL AND shipmt_dist_gc > 0
GROUP BY mode ORDER BY mode
