-- Value per mode and quarter with change from the quarter before.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
),
s AS (SELECT mode, quarter, coalesce(sum(wgt_factor * shipmt_value), 0) AS total_value FROM cur GROUP BY 1, 2)
SELECT a.mode, a.quarter, a.total_value, b.total_value AS prev_value,
  CASE WHEN b.total_value <> 0 THEN a.total_value / b.total_value - 1 END AS change_ratio
FROM s a LEFT JOIN s b ON a.mode = b.mode AND b.quarter = a.quarter - 1
ORDER BY 1, 2
