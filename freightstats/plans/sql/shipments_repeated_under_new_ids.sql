-- All pairs of current shipments on the same route and quarter, compared one by one.
WITH landed AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM landed QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
)
SELECT DISTINCT a.shipmt_id AS first_id, b.shipmt_id AS second_id
FROM cur a JOIN cur b
  ON a.quarter = b.quarter AND a.orig_cfs_area = b.orig_cfs_area AND a.dest_cfs_area = b.dest_cfs_area AND a.shipmt_id < b.shipmt_id
WHERE 100 * abs(a.shipmt_value - b.shipmt_value) <= greatest(a.shipmt_value, b.shipmt_value)
  AND 100 * abs(a.shipmt_wght - b.shipmt_wght) <= greatest(a.shipmt_wght, b.shipmt_wght)
  AND 100 * abs(a.shipmt_dist_routed - b.shipmt_dist_routed) <= greatest(a.shipmt_dist_routed, b.shipmt_dist_routed)
