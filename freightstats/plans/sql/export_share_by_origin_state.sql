-- Share of each origin state's value that is exported.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
),
s AS (
  SELECT orig_state, coalesce(sum(wgt_factor * shipmt_value), 0) AS total_value,
    coalesce(sum(CASE WHEN upper(trim(export_yn)) = 'Y' THEN wgt_factor * shipmt_value END), 0) AS export_value
  FROM cur WHERE orig_state <> 0 GROUP BY 1
)
SELECT orig_state, total_value, export_value, export_value / NULLIF(total_value, 0) AS export_share
FROM s ORDER BY 1
