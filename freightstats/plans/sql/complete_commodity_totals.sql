-- Every shipment beside every commodity it may be, with its part of the value and of the tons.
WITH landed AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT row_number() OVER () AS id, naics, sctg, TRY_CAST(sctg AS INT) AS code,
         coalesce(wgt_factor * shipmt_value, 0) AS v, coalesce(wgt_factor * shipmt_wght / 2000, 0) AS t
  FROM (SELECT * FROM landed QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id))
),
known AS (SELECT sctg AS c, description FROM commodity_codes WHERE sctg NOT IN (0, 99)),
by_industry AS (SELECT naics, code AS c, sum(v) AS v, sum(t) AS t FROM cur WHERE code IN (SELECT c FROM known) GROUP BY ALL),
by_all AS (SELECT c, coalesce(sum(v), 0) AS v, coalesce(sum(t), 0) AS t FROM known LEFT JOIN by_industry USING (c) GROUP BY c),
open_rows AS (
  SELECT *, TRY_CAST(regexp_extract(sctg, '^([0-9]+)-([0-9]+)$', 1) AS INT) AS a, TRY_CAST(regexp_extract(sctg, '^([0-9]+)-([0-9]+)$', 2) AS INT) AS b
  FROM cur WHERE code IS NULL OR code NOT IN (SELECT c FROM known)
),
pairs AS (
  SELECT o.id, o.v, o.t, k.c, coalesce(i.v, 0) AS own_v, coalesce(i.t, 0) AS own_t, l.v AS all_v, l.t AS all_t
  FROM open_rows o JOIN known k ON k.c BETWEEN o.a AND o.b OR NOT coalesce((SELECT count(*) FROM known x WHERE x.c BETWEEN o.a AND o.b) > 0, false)
  LEFT JOIN by_industry i ON i.naics = o.naics AND i.c = k.c JOIN by_all l ON l.c = k.c
),
parts AS (
  SELECT c, v * CASE WHEN sum(own_v) OVER w > 0 THEN own_v / sum(own_v) OVER w WHEN sum(all_v) OVER w > 0 THEN all_v / sum(all_v) OVER w ELSE 1.0 / count(*) OVER w END AS v,
            t * CASE WHEN sum(own_t) OVER w > 0 THEN own_t / sum(own_t) OVER w WHEN sum(all_t) OVER w > 0 THEN all_t / sum(all_t) OVER w ELSE 1.0 / count(*) OVER w END AS t
  FROM pairs WINDOW w AS (PARTITION BY id)
),
spread AS (SELECT c, sum(v) AS v, sum(t) AS t FROM parts GROUP BY c)
SELECT k.c AS sctg, description AS commodity_name, l.v AS direct_value, l.t AS direct_tons, l.v + coalesce(s.v, 0) AS total_value, l.t + coalesce(s.t, 0) AS total_tons
FROM known k JOIN by_all l ON l.c = k.c LEFT JOIN spread s ON s.c = k.c
