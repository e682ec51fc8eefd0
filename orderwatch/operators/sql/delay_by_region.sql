-- Unrounded delay rate per non-null region.
SELECT region, sum(is_delayed) * 100.0 / count(*) AS delay_pct
FROM clean WHERE region IS NOT NULL GROUP BY region ORDER BY region
