-- Change in capped revenue of each region and team against the previous month present.
WITH g AS (SELECT month, region, team, coalesce(sum(revenue_clean::DECIMAL(38,10)), 0) AS s, count(*) AS n,
             sum(is_delayed) AS d FROM clean GROUP BY ALL),
m AS (SELECT month, lag(month) OVER (ORDER BY month) AS previous FROM (SELECT DISTINCT month FROM clean)),
k AS (SELECT DISTINCT m.month, m.previous, g.region, g.team FROM m JOIN g ON g.month = m.month OR g.month = m.previous
      WHERE m.previous IS NOT NULL),
j AS (SELECT k.month, k.region, k.team, coalesce(a.s, 0) AS s1, coalesce(b.s, 0) AS s0, a.n AS n1, a.d AS d1, b.n AS n0, b.d AS d0
      FROM k
      LEFT JOIN g a ON a.month = k.month AND a.region IS NOT DISTINCT FROM k.region AND a.team = k.team
      LEFT JOIN g b ON b.month = k.previous AND b.region IS NOT DISTINCT FROM k.region AND b.team = k.team),
r AS (SELECT month, region, team, round_even(s1, 2)::DOUBLE AS revenue, round_even(s0, 2)::DOUBLE AS previous_revenue,
        round_even(s1 - s0, 2)::DOUBLE AS change,
        ((2000 * d1 + n1) // (2 * n1)) / 10.0 AS delay_rate_pct,
        ((2000 * d0 + n0) // (2 * n0)) / 10.0 AS previous_delay_rate_pct FROM j)
SELECT *, rank() OVER (PARTITION BY month ORDER BY change)::INTEGER AS rank_in_month
FROM r ORDER BY month, rank_in_month, region NULLS FIRST, team
