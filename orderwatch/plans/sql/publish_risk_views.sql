-- Row counts of the published table and the five views.
SELECT 'operations' AS name, 'table' AS kind, (SELECT count(*) FROM clean) AS row_count
UNION ALL SELECT 'monthly_kpi_view', 'view', (SELECT count(*) FROM (SELECT month FROM clean GROUP BY month))
UNION ALL SELECT 'regional_kpi_view', 'view', (SELECT count(*) FROM (SELECT region FROM clean GROUP BY region))
UNION ALL SELECT 'anomaly_view', 'view', (SELECT count(*) FROM clean WHERE revenue_flag = 1)
UNION ALL SELECT 'sla_risk_view', 'view', (SELECT count(*) FROM (SELECT team, region FROM clean GROUP BY team, region))
UNION ALL SELECT 'early_warning_view', 'view', (SELECT count(*) FROM (SELECT team, month FROM clean GROUP BY team, month))
