-- Mode summary with measures as whole-number text.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
),
s AS (
  SELECT mode, count(shipmt_id) AS n_records,
    sum(wgt_factor * shipmt_value) AS v, sum(wgt_factor * shipmt_wght / 2000) AS t,
    sum(wgt_factor * shipmt_dist_routed) / NULLIF(sum(wgt_factor), 0) AS m
  FROM cur GROUP BY mode
)
SELECT mode, n_records,
  format('{:,.0f}', v) AS total_value,
  format('{:,.0f}', t) AS total_tons,
  format('{:,.0f}', m) AS avg_miles
FROM s ORDER BY mode
