-- Share of each origin state's value staying in the state.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
),
s AS (
  SELECT orig_state, sum(wgt_factor * shipmt_value) AS total_value,
    coalesce(sum(CASE WHEN dest_state = orig_state THEN wgt_factor * shipmt_value END), 0) AS within_value
  FROM cur WHERE orig_state <> 0 GROUP BY 1
)
SELECT orig_state, total_value, within_value, within_value / NULLIF(total_value, 0) AS within_share
FROM s ORDER BY 1
