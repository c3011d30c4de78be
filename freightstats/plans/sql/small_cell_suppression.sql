-- State-to-state value with cells under three records withheld.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
),
s AS (SELECT orig_state, dest_state, count(shipmt_id) AS n_records, sum(wgt_factor * shipmt_value) AS v FROM cur GROUP BY 1, 2)
SELECT orig_state, dest_state, n_records, n_records < 3 AS suppressed,
  CASE WHEN n_records >= 3 THEN v END AS total_value
FROM s
