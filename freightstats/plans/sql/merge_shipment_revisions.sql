-- Base and correction rows merged: exact repeats once, latest landing per id.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
)
SELECT *, starts_with(src_file, 'landing/revisions/') AS revised FROM cur
