-- Value and tons per mode over first and current versions.
WITH d AS (SELECT DISTINCT * FROM shipments WHERE shipmt_id IS NOT NULL),
s AS (SELECT shipmt_id, min(loaded_at) AS f, max(loaded_at) AS l FROM d GROUP BY 1),
v AS (SELECT d.*, s.f, s.l FROM d JOIN s USING (shipmt_id))
SELECT mode,
  coalesce(sum(CASE WHEN loaded_at = f THEN wgt_factor * shipmt_value END), 0) AS first_value,
  coalesce(sum(CASE WHEN loaded_at = l THEN wgt_factor * shipmt_value END), 0) AS current_value,
  coalesce(sum(CASE WHEN loaded_at = f THEN wgt_factor * shipmt_wght / 2000 END), 0) AS first_tons,
  coalesce(sum(CASE WHEN loaded_at = l THEN wgt_factor * shipmt_wght / 2000 END), 0) AS current_tons,
  count(*) FILTER (WHERE loaded_at = l AND f < l) AS n_revised
FROM v WHERE loaded_at = f OR loaded_at = l
GROUP BY mode ORDER BY mode
