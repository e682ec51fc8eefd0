-- Whether a team's breach rate rose in the month after each warning or risk level.
WITH m AS (SELECT team, month, count(*)::HUGEINT AS n, sum(sla_breach)::HUGEINT AS b FROM clean GROUP BY team, month),
j AS (SELECT *, lead(n) OVER w AS n2, lead(b) OVER w AS b2 FROM m WINDOW w AS (PARTITION BY team ORDER BY month)),
s AS (SELECT team, month, 'efficiency' AS signal, trend AS label FROM early_warning_view
      UNION ALL SELECT team, month, 'risk', risk_level FROM monthly_team_risk_scores)
SELECT signal, label, count(*) AS team_months, count(*) FILTER (WHERE b2 * n > b * n2) AS worsened,
  ((2000 * count(*) FILTER (WHERE b2 * n > b * n2) + count(*)) // (2 * count(*))) / 10.0 AS worsened_pct,
  ((2000 * sum(b2)::HUGEINT + sum(n2)::HUGEINT) // (2 * sum(n2)::HUGEINT)) / 10.0 AS next_breach_rate_pct
FROM j JOIN s USING (team, month) WHERE n2 IS NOT NULL GROUP BY signal, label ORDER BY signal, label
