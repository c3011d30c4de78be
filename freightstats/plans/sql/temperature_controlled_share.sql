-- Share of weighted shipments needing temperature control per commodity.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
),
s AS (
  SELECT sctg, coalesce(sum(wgt_factor), 0) AS total_shipments,
    coalesce(sum(CASE WHEN upper(trim(temp_cntl_yn)) = 'Y' THEN wgt_factor END), 0) AS controlled_shipments
  FROM cur GROUP BY sctg
)
SELECT sctg, total_shipments, controlled_shipments,
  controlled_shipments / NULLIF(total_shipments, 0) AS controlled_share
FROM s ORDER BY sctg
