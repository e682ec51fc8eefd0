-- Share of orders breaching SLA per month.
SELECT month, sum(sla_breach)::DOUBLE / count(*) AS breach_rate FROM clean GROUP BY month ORDER BY month
