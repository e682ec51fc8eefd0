-- Team-months whose rounded delay rate rose over the previous month.
WITH g AS (SELECT team, month, ((2000 * (sum(is_delayed)) + (count(*))) // (2 * (count(*)))) / 10.0 AS r FROM clean GROUP BY team, month),
t AS (SELECT team, month, r AS delay_rate_this_month,
        lag(r) OVER (PARTITION BY team ORDER BY month) AS delay_rate_last_month FROM g)
SELECT *, (round(delay_rate_this_month * 10) - round(delay_rate_last_month * 10)) / 10 AS change
FROM t WHERE delay_rate_last_month IS NOT NULL
  AND (round(delay_rate_this_month * 10) - round(delay_rate_last_month * 10)) > 0
ORDER BY change DESC, team, month
