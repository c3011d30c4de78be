-- Mode estimates with modelled cv and standard error.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
),
s AS (
  SELECT mode, count(shipmt_id) AS n,
    sum(wgt_factor * shipmt_value) AS total_value, sum(wgt_factor * shipmt_wght / 2000) AS total_tons,
    sum(CASE WHEN shipmt_dist_routed IS NOT NULL THEN wgt_factor * shipmt_wght / 2000 * shipmt_dist_routed END) AS ton_miles,
    sum(wgt_factor * shipmt_dist_routed) / NULLIF(sum(wgt_factor), 0) AS avg_miles
  FROM cur GROUP BY mode
),
l AS (
  SELECT *, CASE WHEN n > 0 THEN ln(n) / ln(2.71828) END AS l,
    CASE WHEN avg_miles > 0 THEN ln(avg_miles) / ln(2.71828) END AS lm
  FROM s
),
c AS (
  SELECT *, exp(3.844 + 0.039 * l - 0.020 * l * l) AS cv_value,
    exp(3.761 + 0.076 * l - 0.019 * l * l) AS cv_tons,
    exp(4.092 - 0.015 * l - 0.012 * l * l) AS cv_ton_miles,
    exp(5.168 - 0.084 * l - 0.376 * lm) AS cv_avg_miles
  FROM l
)
SELECT mode, total_value, cv_value, total_value * cv_value / 100 AS se_value,
  total_tons, cv_tons, total_tons * cv_tons / 100 AS se_tons,
  ton_miles, cv_ton_miles, ton_miles * cv_ton_miles / 100 AS se_ton_miles,
  avg_miles, cv_avg_miles, avg_miles * cv_avg_miles / 100 AS se_avg_miles
FROM c ORDER BY mode
