-- Region by team: delay and breach rates, slow orders and revenue at risk.
WITH p AS (SELECT quantile_cont(processing_time_hrs, 0.9) AS p FROM clean)
SELECT region, team, count(*) AS orders, ((2000 * (sum(is_delayed)) + (count(*))) // (2 * (count(*)))) / 10.0 AS delay_rate_pct,
  ((2000 * (sum(sla_breach)) + (count(*))) // (2 * (count(*)))) / 10.0 AS breach_rate_pct,
  count(*) FILTER (WHERE processing_time_hrs > p.p) AS slow_orders,
  CASE WHEN count(*) FILTER (WHERE processing_time_hrs > p.p) = 0 THEN 0.0
       ELSE round_even(sum(revenue_clean::DECIMAL(38,10)) FILTER (WHERE processing_time_hrs > p.p), 2)::DOUBLE END
    AS revenue_at_risk
FROM clean, p WHERE region IS NOT NULL GROUP BY region, team ORDER BY region, team
