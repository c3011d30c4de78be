-- Count and weighted totals per origin area, labelled when known.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
),
s AS (
  SELECT orig_cfs_area, count(shipmt_id) AS n_records, sum(wgt_factor * shipmt_value) AS total_value, sum(wgt_factor * shipmt_wght / 2000) AS total_tons,
    sum(wgt_factor * shipmt_dist_routed) / NULLIF(sum(wgt_factor), 0) AS avg_miles
  FROM cur GROUP BY 1
)
SELECT s.orig_cfs_area, a.description AS area_name, a.ma_type, n_records, total_value, total_tons, avg_miles
FROM s LEFT JOIN area_codes a ON s.orig_cfs_area = a.cfs_area ORDER BY 1
