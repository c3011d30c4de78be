-- Shipment codes missing from their code tables.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
),
v AS (
  SELECT 'orig_state' AS column_name, CAST(orig_state AS VARCHAR) AS code, wgt_factor FROM cur
   WHERE orig_state IS NULL OR orig_state NOT IN (SELECT code FROM state_codes)
  UNION ALL SELECT 'dest_state', CAST(dest_state AS VARCHAR), wgt_factor FROM cur
   WHERE dest_state IS NULL OR dest_state NOT IN (SELECT code FROM state_codes)
  UNION ALL SELECT 'orig_cfs_area', orig_cfs_area, wgt_factor FROM cur
   WHERE orig_cfs_area IS NULL OR orig_cfs_area NOT IN (SELECT cfs_area FROM area_codes)
  UNION ALL SELECT 'dest_cfs_area', dest_cfs_area, wgt_factor FROM cur
   WHERE dest_cfs_area IS NULL OR dest_cfs_area NOT IN (SELECT cfs_area FROM area_codes)
  UNION ALL SELECT 'naics', CAST(naics AS VARCHAR), wgt_factor FROM cur
   WHERE naics IS NULL OR naics NOT IN (SELECT naics FROM industry_codes)
  UNION ALL SELECT 'sctg', sctg, wgt_factor FROM cur
   WHERE TRY_CAST(sctg AS INTEGER) IS NULL OR TRY_CAST(sctg AS INTEGER) NOT IN (SELECT sctg FROM commodity_codes)
  UNION ALL SELECT 'mode', CAST(mode AS VARCHAR), wgt_factor FROM cur
   WHERE mode IS NULL OR mode NOT IN (SELECT mode_code FROM mode_codes)
)
SELECT column_name, code, count(*) AS n_rows, coalesce(sum(wgt_factor), 0) AS total_weight
FROM v GROUP BY 1, 2 ORDER BY 1, 2
