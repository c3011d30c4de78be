-- Each record's term of every estimate; records outside a group are zeros, which only the row count sees.
WITH landed AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM landed QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
),
grouped AS (
  SELECT 'mode' AS grouping, CAST(mode AS VARCHAR) AS code, * FROM cur
  UNION ALL SELECT 'commodity', sctg, * FROM cur
  UNION ALL SELECT 'origin', CAST(orig_state AS VARCHAR), * FROM cur
),
means AS (
  SELECT *, sum(wgt_factor) OVER g AS w, sum(wgt_factor * shipmt_dist_routed) OVER g / nullif(sum(wgt_factor) OVER g, 0) AS mean_miles
  FROM grouped WINDOW g AS (PARTITION BY grouping, code)
),
terms AS (
  SELECT grouping, code, shipmt_id, mean_miles, wgt_factor * shipmt_value AS v, wgt_factor * shipmt_wght / 2000 AS t,
         wgt_factor * shipmt_wght / 2000 * shipmt_dist_routed AS tm,
         wgt_factor * (coalesce(shipmt_dist_routed, 0) - mean_miles) / nullif(w, 0) AS m
  FROM means
),
sums AS (
  SELECT grouping, code, count(shipmt_id) AS n, any_value(mean_miles) AS mean_miles, (SELECT CAST(count(*) AS DOUBLE) FROM cur) AS rows_all,
         sum(v) AS sv, sum(v * v) AS qv, sum(t) AS st, sum(t * t) AS qt, sum(tm) AS stm, sum(tm * tm) AS qtm, sum(m) AS sm, sum(m * m) AS qm
  FROM terms GROUP BY grouping, code
),
direct AS (
  SELECT *, rows_all / nullif(rows_all - 1, 0) AS f FROM sums
),
errors AS (
  SELECT grouping, code, n, mean_miles,
         100 * sqrt(f * greatest(qv - sv * sv / rows_all, 0)) / nullif(sv, 0) AS dv, 100 * sqrt(f * greatest(qt - st * st / rows_all, 0)) / nullif(st, 0) AS dt,
         100 * sqrt(f * greatest(qtm - stm * stm / rows_all, 0)) / nullif(stm, 0) AS dtm, 100 * sqrt(f * greatest(qm - sm * sm / rows_all, 0)) / nullif(mean_miles, 0) AS dm,
         CASE WHEN n > 0 THEN ln(n) / ln(2.71828) END AS l, CASE WHEN mean_miles > 0 THEN ln(mean_miles) / ln(2.71828) END AS lm
  FROM direct
)
SELECT grouping, code, CASE WHEN dv < 1e-6 THEN 0 ELSE dv END AS direct_value, CASE WHEN dt < 1e-6 THEN 0 ELSE dt END AS direct_tons,
       CASE WHEN dtm < 1e-6 THEN 0 ELSE dtm END AS direct_ton_miles, CASE WHEN dm < 1e-6 THEN 0 ELSE dm END AS direct_avg_miles,
       exp(3.844 + 0.039 * l - 0.020 * l * l) AS modelled_value, exp(3.761 + 0.076 * l - 0.019 * l * l) AS modelled_tons,
       exp(4.092 - 0.015 * l - 0.012 * l * l) AS modelled_ton_miles, exp(5.168 - 0.084 * l - 0.376 * lm) AS modelled_avg_miles
FROM errors
