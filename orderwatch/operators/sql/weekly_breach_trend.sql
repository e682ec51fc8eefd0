-- SLA breach rate per Monday-start week.
SELECT date_trunc('week', date)::DATE AS week_start, min(week)::INTEGER AS iso_week, count(*) AS orders,
  coalesce(sum(sla_breach), 0)::BIGINT AS breaches, coalesce(sum(sla_breach), 0)::DOUBLE / count(*) AS breach_rate
FROM clean GROUP BY 1 ORDER BY 1
