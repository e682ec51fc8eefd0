-- Breach counts and rates per team and region, worst first.
SELECT team, region, count(order_id) AS total_orders, coalesce(sum(sla_breach), 0)::BIGINT AS total_breaches,
  CASE WHEN count(order_id) > 0 THEN ((2000 * (coalesce(sum(sla_breach), 0)) + (count(order_id))) // (2 * (count(order_id)))) / 10.0 END AS breach_rate_pct
FROM clean GROUP BY team, region ORDER BY breach_rate_pct DESC, team, region NULLS FIRST
