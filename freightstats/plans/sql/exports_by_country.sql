-- Unweighted export shipments per country group.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
)
SELECT upper(trim(export_cntry)) AS export_cntry, count(export_cntry) AS n_records
FROM cur WHERE upper(trim(export_yn)) = 'Y'
GROUP BY 1 ORDER BY n_records, export_cntry
