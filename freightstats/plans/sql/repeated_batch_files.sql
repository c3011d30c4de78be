-- Landing files with rows that arrived more than once.
WITH f AS (
  SELECT src_file, count(*) AS n_rows FROM shipments GROUP BY 1
),
d AS (
  SELECT src_file, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM shipments) GROUP BY 1
)
SELECT f.src_file, n_rows, n_distinct_rows, n_rows - n_distinct_rows AS n_extra
FROM f JOIN d ON f.src_file = d.src_file
WHERE n_rows > n_distinct_rows ORDER BY 1
