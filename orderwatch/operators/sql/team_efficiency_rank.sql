-- Teams ranked by unrounded mean efficiency within each month.
SELECT team, month, (CASE WHEN (en) = 0 THEN NULL ELSE sign(((es) * 10000000000)::HUGEINT) * ((abs(((es) * 10000000000)::HUGEINT * 100) // ((en)::HUGEINT * 10000000000)) + CASE WHEN 2 * (abs(((es) * 10000000000)::HUGEINT * 100) % ((en)::HUGEINT * 10000000000)) > ((en)::HUGEINT * 10000000000) OR (2 * (abs(((es) * 10000000000)::HUGEINT * 100) % ((en)::HUGEINT * 10000000000)) = ((en)::HUGEINT * 10000000000) AND (abs(((es) * 10000000000)::HUGEINT * 100) // ((en)::HUGEINT * 10000000000)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END) AS avg_efficiency,
  rank() OVER (PARTITION BY month ORDER BY e DESC NULLS LAST)::INTEGER AS rank_this_month
FROM (SELECT team, month, sum(efficiency_score::DECIMAL(38,10)) / count(efficiency_score) AS e, sum(efficiency_score::DECIMAL(38,10)) AS es, count(efficiency_score) AS en
      FROM clean GROUP BY team, month)
ORDER BY month, rank_this_month, team
