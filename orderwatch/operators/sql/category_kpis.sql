-- KPIs per business category.
SELECT category, count(*) AS orders, round_even(sum((revenue_clean)::DECIMAL(38,10)), 2)::DOUBLE AS total_revenue, (CASE WHEN (count(profit_margin)) = 0 THEN NULL ELSE sign(((sum((profit_margin)::DECIMAL(38,10))) * 10000000000)::HUGEINT) * ((abs(((sum((profit_margin)::DECIMAL(38,10))) * 10000000000)::HUGEINT * 100) // ((count(profit_margin))::HUGEINT * 10000000000)) + CASE WHEN 2 * (abs(((sum((profit_margin)::DECIMAL(38,10))) * 10000000000)::HUGEINT * 100) % ((count(profit_margin))::HUGEINT * 10000000000)) > ((count(profit_margin))::HUGEINT * 10000000000) OR (2 * (abs(((sum((profit_margin)::DECIMAL(38,10))) * 10000000000)::HUGEINT * 100) % ((count(profit_margin))::HUGEINT * 10000000000)) = ((count(profit_margin))::HUGEINT * 10000000000) AND (abs(((sum((profit_margin)::DECIMAL(38,10))) * 10000000000)::HUGEINT * 100) // ((count(profit_margin))::HUGEINT * 10000000000)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END) AS avg_margin,
  ((2000 * (sum(is_delayed)) + (count(*))) // (2 * (count(*)))) / 10.0 AS delay_rate_pct, ((2000 * (sum(sla_breach)) + (count(*))) // (2 * (count(*)))) / 10.0 AS breach_rate_pct
FROM clean GROUP BY category ORDER BY total_revenue DESC, category NULLS FIRST
