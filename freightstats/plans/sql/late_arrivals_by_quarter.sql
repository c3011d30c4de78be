-- Landed rows per quarter and those landing over 90 days after quarter end.
WITH e AS (
  SELECT quarter, loaded_at,
    CASE quarter WHEN 1 THEN TIMESTAMPTZ '2012-04-01 00:00:00+00' WHEN 2 THEN TIMESTAMPTZ '2012-07-01 00:00:00+00'
                 WHEN 3 THEN TIMESTAMPTZ '2012-10-01 00:00:00+00' WHEN 4 THEN TIMESTAMPTZ '2013-01-01 00:00:00+00' END AS q_end
  FROM shipments
)
SELECT quarter, count(*) AS n_rows,
  count(*) FILTER (WHERE loaded_at > q_end + INTERVAL 90 DAY) AS n_late,
  count(*) FILTER (WHERE loaded_at > q_end + INTERVAL 90 DAY) / count(*) AS late_share
FROM e GROUP BY 1 ORDER BY 1
