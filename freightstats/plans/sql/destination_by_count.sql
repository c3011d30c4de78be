-- Count and weighted totals per matched state code, with its name.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
)
SELECT s.state AS state_name, cur.dest_state,
  count(shipmt_id) AS n_records,
  sum(wgt_factor * shipmt_value) AS total_value,
  sum(wgt_factor * shipmt_wght / 2000) AS total_tons,
  sum(wgt_factor * shipmt_dist_routed) / NULLIF(sum(wgt_factor), 0) AS avg_miles
FROM cur JOIN state_codes s ON cur.dest_state = s.code
GROUP BY s.state, cur.dest_state
ORDER BY n_records, dest_state
