-- Every distinct landed row; the landing times of a shipment number its versions.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
versions AS (
  SELECT shipmt_id, loaded_at,
         row_number() OVER (PARTITION BY shipmt_id ORDER BY loaded_at) AS version_no,
         lead(loaded_at) OVER (PARTITION BY shipmt_id ORDER BY loaded_at) AS valid_to
  FROM (SELECT DISTINCT shipmt_id, loaded_at FROM distinct_rows WHERE shipmt_id IS NOT NULL)
)
SELECT d.*, CAST(coalesce(v.version_no, 1) AS INT) AS version_no, d.loaded_at AS valid_from, v.valid_to,
       v.valid_to IS NULL AS is_current
FROM distinct_rows d LEFT JOIN versions v ON v.shipmt_id = d.shipmt_id AND v.loaded_at = d.loaded_at
