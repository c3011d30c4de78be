-- The 20 interstate state pairs with the most value.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
),
s AS (
  SELECT orig_state, dest_state, sum(wgt_factor * shipmt_value) AS total_value, sum(wgt_factor * shipmt_wght / 2000) AS total_tons
  FROM cur WHERE orig_state <> 0 AND orig_state <> dest_state GROUP BY 1, 2
),
r AS (
  SELECT row_number() OVER (ORDER BY total_value DESC NULLS LAST, orig_state, dest_state)::INTEGER AS rank_no, *
  FROM s
)
SELECT rank_no, orig_state, dest_state, total_value, total_tons FROM r WHERE rank_no <= 20 ORDER BY rank_no
