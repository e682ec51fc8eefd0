-- Every delivered spelling of region, team, category and status with its standard label.
WITH labels AS (
  SELECT 'region' AS field, unnest(['North', 'South', 'East', 'West', 'Central']) AS standard
  UNION ALL SELECT 'team', unnest(['Team A', 'Team B', 'Team C', 'Team D', 'Team E'])
  UNION ALL SELECT 'category', unnest(['Logistics', 'Finance', 'Operations', 'HR', 'Sales'])
  UNION ALL SELECT 'status', unnest(['Completed', 'Delayed', 'Pending', 'Cancelled', 'Escalated'])),
cells AS (
  SELECT 'region' AS field, region AS delivered FROM order_feed
  UNION ALL SELECT 'team', team FROM order_feed
  UNION ALL SELECT 'category', category FROM order_feed
  UNION ALL SELECT 'status', status FROM order_feed)
SELECT c.field, c.delivered, any_value(l.standard) AS standard, count(*) AS rows
FROM cells c LEFT JOIN labels l ON l.field = c.field
  AND lower(regexp_replace(c.delivered, '[^A-Za-z0-9]', '', 'g')) = lower(replace(l.standard, ' ', ''))
WHERE c.delivered IS NOT NULL GROUP BY c.field, c.delivered ORDER BY c.field, c.delivered
