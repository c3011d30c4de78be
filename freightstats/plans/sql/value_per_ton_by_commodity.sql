-- Dollars per ton per commodity text.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
),
s AS (
  SELECT sctg, sum(wgt_factor * shipmt_value) AS total_value, sum(wgt_factor * shipmt_wght / 2000) AS total_tons
  FROM cur
  WHERE wgt_factor IS NOT NULL AND shipmt_value IS NOT NULL AND shipmt_wght IS NOT NULL
  GROUP BY sctg
)
SELECT sctg, total_value, total_tons, total_value / NULLIF(total_tons, 0) AS value_per_ton
FROM s ORDER BY sctg
