-- Count and weighted totals per commodity label; the stored code is read as an integer.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
)
SELECT c.description AS commodity_name,
  count(shipmt_id) AS n_records,
  sum(wgt_factor * shipmt_value) AS total_value,
  sum(wgt_factor * shipmt_wght / 2000) AS total_tons,
  sum(wgt_factor * shipmt_dist_routed) / NULLIF(sum(wgt_factor), 0) AS avg_miles
FROM cur JOIN commodity_codes c ON TRY_CAST(cur.sctg AS INTEGER) = c.sctg
GROUP BY c.description
ORDER BY commodity_name, commodity_name
