-- Monthly KPIs with each month's earliest order time, ordered by it.
SELECT month,
  min(date) AS month_start_date,
  count(order_id) AS total_orders,
  round_even(sum((revenue_clean)::DECIMAL(38,10)), 2)::DOUBLE AS total_revenue,
  round_even(sum((profit)::DECIMAL(38,10)), 2)::DOUBLE AS total_profit,
  (CASE WHEN (count(profit_margin)) = 0 THEN NULL ELSE sign(((sum((profit_margin)::DECIMAL(38,10))) * 10000000000)::HUGEINT) * ((abs(((sum((profit_margin)::DECIMAL(38,10))) * 10000000000)::HUGEINT * 100) // ((count(profit_margin))::HUGEINT * 10000000000)) + CASE WHEN 2 * (abs(((sum((profit_margin)::DECIMAL(38,10))) * 10000000000)::HUGEINT * 100) % ((count(profit_margin))::HUGEINT * 10000000000)) > ((count(profit_margin))::HUGEINT * 10000000000) OR (2 * (abs(((sum((profit_margin)::DECIMAL(38,10))) * 10000000000)::HUGEINT * 100) % ((count(profit_margin))::HUGEINT * 10000000000)) = ((count(profit_margin))::HUGEINT * 10000000000) AND (abs(((sum((profit_margin)::DECIMAL(38,10))) * 10000000000)::HUGEINT * 100) // ((count(profit_margin))::HUGEINT * 10000000000)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END) AS avg_profit_margin,
  (CASE WHEN (count(efficiency_score)) = 0 THEN NULL ELSE sign(((sum((efficiency_score)::DECIMAL(38,10))) * 10000000000)::HUGEINT) * ((abs(((sum((efficiency_score)::DECIMAL(38,10))) * 10000000000)::HUGEINT * 100) // ((count(efficiency_score))::HUGEINT * 10000000000)) + CASE WHEN 2 * (abs(((sum((efficiency_score)::DECIMAL(38,10))) * 10000000000)::HUGEINT * 100) % ((count(efficiency_score))::HUGEINT * 10000000000)) > ((count(efficiency_score))::HUGEINT * 10000000000) OR (2 * (abs(((sum((efficiency_score)::DECIMAL(38,10))) * 10000000000)::HUGEINT * 100) % ((count(efficiency_score))::HUGEINT * 10000000000)) = ((count(efficiency_score))::HUGEINT * 10000000000) AND (abs(((sum((efficiency_score)::DECIMAL(38,10))) * 10000000000)::HUGEINT * 100) // ((count(efficiency_score))::HUGEINT * 10000000000)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END) AS avg_efficiency
FROM clean GROUP BY month ORDER BY month_start_date, month
