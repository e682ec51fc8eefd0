-- The default 13-month selection around the middle month.
WITH months AS (SELECT month, (row_number() OVER (ORDER BY month) - 1)::INTEGER AS position
           FROM (SELECT DISTINCT month FROM clean WHERE month IS NOT NULL)
           WHERE month < (SELECT max(month) FROM clean)),
dm AS (SELECT month, position FROM months, (SELECT count(*) AS n FROM months) c
       WHERE position >= greatest(0, c.n // 2 - 4) AND position <= least(c.n - 1, c.n // 2 + 8))
SELECT month, position FROM dm ORDER BY month
