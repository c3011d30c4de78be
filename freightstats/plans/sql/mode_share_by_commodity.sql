-- Split of each commodity's value across modes.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
),
s AS (
  SELECT sctg, mode, coalesce(sum(wgt_factor * shipmt_value), 0) AS total_value
  FROM cur WHERE sctg IS NOT NULL GROUP BY 1, 2
)
SELECT sctg, mode, total_value,
  total_value / NULLIF(sum(total_value) OVER (PARTITION BY sctg), 0) AS value_share
FROM s ORDER BY 1, 2
