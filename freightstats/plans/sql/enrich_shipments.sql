-- Every current row with its seven codes decoded (rows missing a match drop).
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
)
SELECT shipmt_id, orig_state, so.state AS orig_state_name, orig_ma, orig_cfs_area, ao.description AS orig_area_name,
  dest_state, sd.state AS dest_state_name, dest_ma, dest_cfs_area, ad.description AS dest_area_name,
  cur.naics, i.description AS industry_name, quarter, cur.sctg, c.description AS commodity_name,
  mode, m.description AS mode_name, shipmt_value, shipmt_wght, shipmt_dist_gc, shipmt_dist_routed,
  temp_cntl_yn, export_yn, export_cntry, hazmat, wgt_factor
FROM cur
JOIN state_codes so ON cur.orig_state = so.code
JOIN state_codes sd ON cur.dest_state = sd.code
JOIN area_codes ao ON cur.orig_cfs_area = ao.cfs_area
JOIN area_codes ad ON cur.dest_cfs_area = ad.cfs_area
JOIN industry_codes i ON cur.naics = i.naics
JOIN commodity_codes c ON TRY_CAST(cur.sctg AS INTEGER) = c.sctg
JOIN mode_codes m ON cur.mode = m.mode_code
