-- Five commodity codes with the most value per origin state.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
),
s AS (SELECT orig_state, sctg, coalesce(sum(wgt_factor * shipmt_value), 0) AS total_value FROM cur WHERE sctg IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY orig_state ORDER BY total_value DESC, sctg)::INTEGER AS rank_no FROM s)
SELECT orig_state, rank_no, sctg, total_value FROM r WHERE rank_no <= 5 ORDER BY 1, 2
