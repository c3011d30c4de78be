-- Unweighted hazardous shipments per state name (dest_state) and hazard class.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
)
SELECT s.state AS state_name, upper(trim(cur.hazmat)) AS hazmat, count(*) AS n_records
FROM cur JOIN state_codes s ON cur.dest_state = s.code
WHERE upper(trim(cur.hazmat)) <> 'N'
GROUP BY 1, 2 ORDER BY n_records, state_name, hazmat
