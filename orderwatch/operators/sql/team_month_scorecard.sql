-- Team-month scorecard: efficiency rank, delay trend, breach rate, warning.
WITH g AS (SELECT team, month, count(*) AS orders, sum(efficiency_score::DECIMAL(38,10)) / count(efficiency_score) AS e, sum(efficiency_score::DECIMAL(38,10)) AS es, count(efficiency_score) AS en,
             ((2000 * (sum(is_delayed)) + (count(*))) // (2 * (count(*)))) / 10.0 AS dr, ((2000 * (sum(sla_breach)) + (count(*))) // (2 * (count(*)))) / 10.0 AS breach_rate_pct
           FROM clean GROUP BY team, month),
w AS (SELECT *, rank() OVER (PARTITION BY month ORDER BY e DESC NULLS LAST)::INTEGER AS rank_this_month,
        lag(dr) OVER (PARTITION BY team ORDER BY month) AS delay_rate_last_month,
        lag(e, 1) OVER (PARTITION BY team ORDER BY month) AS e1, lag(e, 2) OVER (PARTITION BY team ORDER BY month) AS e2
      FROM g)
SELECT team, month, orders, (CASE WHEN (en) = 0 THEN NULL ELSE sign(((es) * 10000000000)::HUGEINT) * ((abs(((es) * 10000000000)::HUGEINT * 100) // ((en)::HUGEINT * 10000000000)) + CASE WHEN 2 * (abs(((es) * 10000000000)::HUGEINT * 100) % ((en)::HUGEINT * 10000000000)) > ((en)::HUGEINT * 10000000000) OR (2 * (abs(((es) * 10000000000)::HUGEINT * 100) % ((en)::HUGEINT * 10000000000)) = ((en)::HUGEINT * 10000000000) AND (abs(((es) * 10000000000)::HUGEINT * 100) // ((en)::HUGEINT * 10000000000)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END) AS avg_efficiency, rank_this_month,
  dr AS delay_rate_this_month, delay_rate_last_month, breach_rate_pct,
  CASE WHEN e < e1 AND e1 < e2 THEN 'WARNING - dropping for 3 months' ELSE 'stable' END AS trend
FROM w ORDER BY team, month
