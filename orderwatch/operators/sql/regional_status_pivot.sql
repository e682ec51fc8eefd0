-- Order counts by region and exact status, with the delay rate.
SELECT region,
  count(*) FILTER (WHERE status = 'Completed') AS completed,
  count(*) FILTER (WHERE status = 'Delayed') AS delayed,
  count(*) FILTER (WHERE status = 'Pending') AS pending,
  count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
  count(*) FILTER (WHERE status = 'Escalated') AS escalated,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Completed', 'Delayed', 'Pending', 'Cancelled', 'Escalated')) AS other,
  ((2000 * (count(*) FILTER (WHERE status = 'Delayed')) + (count(*))) // (2 * (count(*)))) / 10.0 AS delay_rate_pct
FROM clean GROUP BY region ORDER BY region NULLS LAST
