-- Orders above mean + 3 population deviations of capped revenue.
WITH t AS (SELECT avg(revenue_clean) + 3 * stddev_pop(revenue_clean) AS t FROM clean),
s AS (SELECT order_id, date, region, team, revenue_clean, status FROM clean, t WHERE revenue_clean > t.t),
m AS (SELECT region, (sum(revenue_clean::DECIMAL(38,10)) / count(revenue_clean))::DOUBLE AS m FROM s GROUP BY region)
SELECT s.order_id, s.date, s.region, s.team, s.revenue_clean, s.status,
  round_even((s.revenue_clean - m.m) * 100, 0) / 100 AS diff_from_avg
FROM s LEFT JOIN m ON s.region IS NOT DISTINCT FROM m.region
ORDER BY s.revenue_clean DESC, s.order_id
