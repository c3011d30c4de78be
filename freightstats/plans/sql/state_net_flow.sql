-- Interstate tons out, in and net per state.
WITH distinct_rows AS (SELECT DISTINCT * FROM shipments),
cur AS (
  SELECT * FROM distinct_rows
  QUALIFY shipmt_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY shipmt_id)
),
x AS (SELECT * FROM cur WHERE orig_state <> 0 AND orig_state <> dest_state),
states AS (SELECT orig_state AS state FROM x UNION SELECT dest_state FROM x),
o AS (SELECT orig_state AS state, sum(wgt_factor * shipmt_wght / 2000) AS t FROM x GROUP BY 1),
i AS (SELECT dest_state AS state, sum(wgt_factor * shipmt_wght / 2000) AS t FROM x GROUP BY 1)
SELECT states.state, coalesce(o.t, 0) AS outbound_tons, coalesce(i.t, 0) AS inbound_tons,
  coalesce(i.t, 0) - coalesce(o.t, 0) AS net_tons
FROM states LEFT JOIN o ON o.state = states.state LEFT JOIN i ON i.state = states.state
ORDER BY 1
