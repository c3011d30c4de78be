-- Unweighted export shipments per origin state name and country group.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
)
SELECT s.state AS state_name, upper(trim(cur.export_cntry)) AS export_cntry,
  count(cur.export_cntry) AS n_records
FROM cur JOIN state_codes s ON cur.orig_state = s.code
WHERE upper(trim(cur.export_yn)) = 'Y'
GROUP BY 1, 2 ORDER BY n_records, state_name, export_cntry
