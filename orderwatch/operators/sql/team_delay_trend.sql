-- Each team's monthly delay rate beside the previous present month's.
WITH g AS (SELECT team, month, ((2000 * (sum(is_delayed)) + (count(*))) // (2 * (count(*)))) / 10.0 AS r FROM clean GROUP BY team, month)
SELECT team, month, r AS delay_rate_this_month,
  lag(r) OVER (PARTITION BY team ORDER BY month) AS delay_rate_last_month
FROM g ORDER BY team, month
