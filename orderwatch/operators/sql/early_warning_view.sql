-- Monthly team efficiency with the previous month and a warning label.
WITH g AS (SELECT team, month, sum(efficiency_score::DECIMAL(38,10)) / count(efficiency_score) AS e, sum(efficiency_score::DECIMAL(38,10)) AS es, count(efficiency_score) AS en
           FROM clean GROUP BY team, month),
w AS (SELECT team, month, e, es, en, lag(e, 1) OVER (PARTITION BY team ORDER BY month) AS e1, lag(es, 1) OVER (PARTITION BY team ORDER BY month) AS es1, lag(en, 1) OVER (PARTITION BY team ORDER BY month) AS en1, lag(es, 2) OVER (PARTITION BY team ORDER BY month) AS es2, lag(en, 2) OVER (PARTITION BY team ORDER BY month) AS en2,
        lag(e, 2) OVER (PARTITION BY team ORDER BY month) AS e2 FROM g)
SELECT team, month, (CASE WHEN (en) = 0 THEN NULL ELSE sign(((es) * 10000000000)::HUGEINT) * ((abs(((es) * 10000000000)::HUGEINT * 100) // ((en)::HUGEINT * 10000000000)) + CASE WHEN 2 * (abs(((es) * 10000000000)::HUGEINT * 100) % ((en)::HUGEINT * 10000000000)) > ((en)::HUGEINT * 10000000000) OR (2 * (abs(((es) * 10000000000)::HUGEINT * 100) % ((en)::HUGEINT * 10000000000)) = ((en)::HUGEINT * 10000000000) AND (abs(((es) * 10000000000)::HUGEINT * 100) // ((en)::HUGEINT * 10000000000)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END) AS efficiency, (CASE WHEN (en1) = 0 THEN NULL ELSE sign(((es1) * 10000000000)::HUGEINT) * ((abs(((es1) * 10000000000)::HUGEINT * 100) // ((en1)::HUGEINT * 10000000000)) + CASE WHEN 2 * (abs(((es1) * 10000000000)::HUGEINT * 100) % ((en1)::HUGEINT * 10000000000)) > ((en1)::HUGEINT * 10000000000) OR (2 * (abs(((es1) * 10000000000)::HUGEINT * 100) % ((en1)::HUGEINT * 10000000000)) = ((en1)::HUGEINT * 10000000000) AND (abs(((es1) * 10000000000)::HUGEINT * 100) // ((en1)::HUGEINT * 10000000000)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END) AS last_month,
  CASE WHEN e < e1 AND e1 < e2 THEN 'WARNING' ELSE 'Stable' END AS trend
FROM w ORDER BY team, month
