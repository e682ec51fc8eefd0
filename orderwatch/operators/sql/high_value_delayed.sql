-- The 50 largest delayed orders above 1.5 x the mean capped revenue.
SELECT order_id, date, region, team, round_even((revenue_clean) * 100, 0) / 100 AS revenue, processing_time_hrs, status
FROM clean, (SELECT (sum(revenue_clean::DECIMAL(38,10)) / count(revenue_clean))::DOUBLE AS a FROM clean) x
WHERE status = 'Delayed' AND revenue_clean > 1.5 * x.a
ORDER BY revenue_clean DESC, order_id LIMIT 50
