-- Mode summary from rows landed by 2013-01-31 00:00 UTC.
WITH landed AS (SELECT DISTINCT * FROM shipments WHERE loaded_at <= TIMESTAMPTZ '2013-01-31 00:00:00+00'),
cur AS (
  SELECT * FROM landed
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
)
SELECT mode, count(shipmt_id) AS n_records, sum(wgt_factor * shipmt_value) AS total_value,
  sum(wgt_factor * shipmt_wght / 2000) AS total_tons,
  sum(wgt_factor * shipmt_dist_routed) / NULLIF(sum(wgt_factor), 0) AS avg_miles
FROM cur GROUP BY mode ORDER BY mode
