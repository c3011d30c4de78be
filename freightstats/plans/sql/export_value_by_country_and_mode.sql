-- Export value and tons per country group and mode.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
)
SELECT upper(trim(export_cntry)) AS export_cntry, mode, count(shipmt_id) AS n_records,
  sum(wgt_factor * shipmt_value) AS total_value, sum(wgt_factor * shipmt_wght / 2000) AS total_tons
FROM cur WHERE upper(trim(export_yn)) = 'Y'
GROUP BY 1, 2 ORDER BY 1, 2
