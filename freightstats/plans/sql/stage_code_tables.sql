-- The five code tables in one long form.
SELECT 'area' AS code_table, cfs_area AS code, description AS label, state_code, ma_code, ma_type FROM area_codes
UNION ALL SELECT 'mode', CAST(mode_code AS VARCHAR), description, NULL, NULL, NULL FROM mode_codes
UNION ALL SELECT 'industry', CAST(naics AS VARCHAR), description, NULL, NULL, NULL FROM industry_codes
UNION ALL SELECT 'commodity', CAST(sctg AS VARCHAR), description, NULL, NULL, NULL FROM commodity_codes
UNION ALL SELECT 'state', CAST(code AS VARCHAR), state, NULL, NULL, NULL FROM state_codes
