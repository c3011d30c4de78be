-- Published generalized-variance curves (log base 2.71828) per sctg.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
),
cells AS (
  SELECT sctg, count(shipmt_id) AS n,
    sum(wgt_factor * shipmt_dist_routed) / NULLIF(sum(wgt_factor), 0) AS m
  FROM cur GROUP BY sctg
),
logs AS (
  SELECT sctg,
    CASE WHEN n > 0 THEN ln(n) / ln(2.71828) END AS l,
    CASE WHEN m > 0 THEN ln(m) / ln(2.71828) END AS lm
  FROM cells
)
SELECT sctg,
  exp(3.844 + 0.039 * l - 0.020 * l * l) AS cv_value,
  exp(3.761 + 0.076 * l - 0.019 * l * l) AS cv_tons,
  exp(4.092 - 0.015 * l - 0.012 * l * l) AS cv_ton_miles,
  exp(5.168 - 0.084 * l - 0.376 * lm) AS cv_avg_miles
FROM logs
ORDER BY sctg
