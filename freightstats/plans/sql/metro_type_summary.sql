-- Count and weighted totals per origin area type.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
)
SELECT a.ma_type, count(shipmt_id) AS n_records, sum(wgt_factor * shipmt_value) AS total_value, sum(wgt_factor * shipmt_wght / 2000) AS total_tons,
  sum(wgt_factor * shipmt_dist_routed) / NULLIF(sum(wgt_factor), 0) AS avg_miles
FROM cur JOIN area_codes a ON cur.orig_cfs_area = a.cfs_area
GROUP BY 1 ORDER BY 1
