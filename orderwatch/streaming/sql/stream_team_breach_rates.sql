-- Breach rates per team and region over the orders passed on by the order stream.
WITH first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) AS rn
                                   FROM order_feed WHERE order_id IS NOT NULL) WHERE rn = 1)
SELECT coalesce(team, 'Unassigned') AS team, region, count(*) AS total_orders,
  coalesce(sum(sla_breach), 0)::BIGINT AS total_breaches,
  ((2000 * coalesce(sum(sla_breach), 0) + count(*)) // (2 * count(*))) / 10.0 AS breach_rate_pct
FROM first GROUP BY 1, 2 ORDER BY breach_rate_pct DESC, team, region NULLS FIRST
