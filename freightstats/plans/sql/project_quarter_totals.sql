-- How quarters filled up by age, and what is still to come for the younger ones.
WITH input AS (SELECT DISTINCT * FROM shipments WHERE loaded_at <= TIMESTAMPTZ '2013-01-31 00:00:00+00' AND quarter BETWEEN 1 AND 4),
versions AS (
  SELECT *, CASE WHEN shipmt_id IS NULL THEN loaded_at ELSE min(loaded_at) OVER (PARTITION BY shipmt_id) END AS first_at FROM input
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
),
quarters(quarter, ends, age) AS (
  VALUES (1, TIMESTAMPTZ '2012-04-01 00:00:00+00', 10), (2, TIMESTAMPTZ '2012-07-01 00:00:00+00', 7),
         (3, TIMESTAMPTZ '2012-10-01 00:00:00+00', 4), (4, TIMESTAMPTZ '2013-01-01 00:00:00+00', 1)
),
x AS (
  SELECT mode, v.quarter, age, coalesce(wgt_factor * shipmt_value, 0) AS x, greatest(floor((epoch(first_at) - epoch(ends)) / 2592000), 0) AS delay
  FROM versions v JOIN quarters USING (quarter)
),
steps AS (
  SELECT k, coalesce(sum(CASE WHEN delay < k + 1 THEN x END) / nullif(sum(CASE WHEN delay < k THEN x END), 0), 1) AS g
  FROM range(1, 10) r(k) LEFT JOIN x ON age > k GROUP BY k
)
SELECT mode, quarter, coalesce(sum(CASE WHEN delay < age THEN x END), 0) AS landed_value,
       coalesce(sum(CASE WHEN delay < age THEN x END), 0) * coalesce((SELECT product(g) FROM steps WHERE k >= x.age), 1) AS projected_value
FROM x GROUP BY mode, quarter, age
