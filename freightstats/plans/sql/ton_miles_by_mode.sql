-- Ton-miles, tons and average haul per mode.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
),
s AS (
  SELECT mode,
    sum(CASE WHEN shipmt_dist_routed IS NOT NULL THEN wgt_factor * shipmt_wght / 2000 * shipmt_dist_routed END) AS ton_miles,
    sum(wgt_factor * shipmt_wght / 2000) AS total_tons,
    sum(CASE WHEN shipmt_dist_routed IS NOT NULL THEN wgt_factor * shipmt_wght / 2000 END) AS haul_tons
  FROM cur GROUP BY mode
)
SELECT mode, ton_miles, total_tons, ton_miles / NULLIF(haul_tons, 0) AS avg_haul
FROM s ORDER BY mode
