-- Every order's efficiency, gaps filled with the median of the rest.
WITH repaired AS (SELECT * REPLACE (coalesce(efficiency_score,
                 (SELECT quantile_cont(efficiency_score, 0.5) FROM clean)) AS efficiency_score) FROM clean)
SELECT order_id, efficiency_score FROM repaired
