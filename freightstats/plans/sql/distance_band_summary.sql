-- Weighted shipments, value and tons per routed-distance band.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
),
b AS (
  SELECT *,
    CASE WHEN shipmt_dist_routed >= 2000 THEN 2000 WHEN shipmt_dist_routed >= 1500 THEN 1500
         WHEN shipmt_dist_routed >= 1000 THEN 1000 WHEN shipmt_dist_routed >= 750 THEN 750
         WHEN shipmt_dist_routed >= 500 THEN 500 WHEN shipmt_dist_routed >= 250 THEN 250
         WHEN shipmt_dist_routed >= 100 THEN 100 WHEN shipmt_dist_routed >= 50 THEN 50
         WHEN shipmt_dist_routed >= 0 THEN 0 END AS band_lower,
    CASE WHEN shipmt_dist_routed >= 2000 THEN NULL WHEN shipmt_dist_routed >= 1500 THEN 2000
         WHEN shipmt_dist_routed >= 1000 THEN 1500 WHEN shipmt_dist_routed >= 750 THEN 1000
         WHEN shipmt_dist_routed >= 500 THEN 750 WHEN shipmt_dist_routed >= 250 THEN 500
         WHEN shipmt_dist_routed >= 100 THEN 250 WHEN shipmt_dist_routed >= 50 THEN 100
         WHEN shipmt_dist_routed >= 0 THEN 50 END AS band_upper
  FROM cur
)
SELECT band_lower::INTEGER AS band_lower, band_upper::INTEGER AS band_upper, count(shipmt_id) AS n_records,
  sum(wgt_factor) AS total_shipments, sum(wgt_factor * shipmt_value) AS total_value, sum(wgt_factor * shipmt_wght / 2000) AS total_tons
FROM b GROUP BY 1, 2 ORDER BY 1
