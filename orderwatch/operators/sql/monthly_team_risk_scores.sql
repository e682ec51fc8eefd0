-- Team risk scores within each month.
WITH repaired AS (SELECT * REPLACE (coalesce(efficiency_score,
                 (SELECT quantile_cont(efficiency_score, 0.5) FROM clean)) AS efficiency_score) FROM clean)
, g AS (SELECT team, month, count(*) AS n, sum(is_delayed) AS dl, sum(sla_breach) AS br,
        sum(efficiency_score::DECIMAL(38,10)) AS es, count(efficiency_score) AS en FROM repaired GROUP BY team, month),
s AS (SELECT team, month, dl / n AS d, br / n AS b, es / en AS e, es, en,
        sum(es) OVER (PARTITION BY month) / sum(en) OVER (PARTITION BY month) AS ee FROM g),
sc AS (SELECT team, month, round_even((40 * d + 35 * b + CASE WHEN e < ee THEN 25 ELSE 0 END) * 10, 0) / 10 AS risk_score,
         round_even(d * 100 * 10, 0) / 10 AS delay_rate_pct, round_even(b * 100 * 10, 0) / 10 AS sla_breach_pct,
         (CASE WHEN (en) = 0 THEN NULL ELSE sign(((es) * 10000000000)::HUGEINT) * ((abs(((es) * 10000000000)::HUGEINT * 100) // ((en)::HUGEINT * 10000000000)) + CASE WHEN 2 * (abs(((es) * 10000000000)::HUGEINT * 100) % ((en)::HUGEINT * 10000000000)) > ((en)::HUGEINT * 10000000000) OR (2 * (abs(((es) * 10000000000)::HUGEINT * 100) % ((en)::HUGEINT * 10000000000)) = ((en)::HUGEINT * 10000000000) AND (abs(((es) * 10000000000)::HUGEINT * 100) // ((en)::HUGEINT * 10000000000)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END) AS avg_efficiency FROM s)
SELECT team, month, risk_score,
  CASE WHEN risk_score >= 60 THEN 'High' WHEN risk_score >= 30 THEN 'Medium' ELSE 'Low' END AS risk_level,
  delay_rate_pct, sla_breach_pct, avg_efficiency
FROM sc ORDER BY team, month
