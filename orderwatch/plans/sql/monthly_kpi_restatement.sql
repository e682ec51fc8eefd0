-- Monthly figures before and after corrections.
WITH b AS (SELECT month, count(*) AS n, coalesce(sum(revenue_clean::DECIMAL(38,10)), 0) AS r, sum(is_delayed) AS d,
             coalesce(sum(sla_breach), 0) AS s FROM clean WHERE order_id IS NOT NULL GROUP BY month),
a AS (SELECT month, count(*) AS n, coalesce(sum(revenue_clean::DECIMAL(38,10)), 0) AS r, sum(is_delayed) AS d,
        coalesce(sum(sla_breach), 0) AS s FROM clean_corrected WHERE month IS NOT NULL GROUP BY month)
SELECT coalesce(b.month, a.month) AS month,
  coalesce(b.n, 0) AS orders_before, coalesce(a.n, 0) AS orders_after,
  round_even(coalesce(b.r, 0), 2)::DOUBLE AS revenue_before, round_even(coalesce(a.r, 0), 2)::DOUBLE AS revenue_after,
  round_even(coalesce(a.r, 0) - coalesce(b.r, 0), 2)::DOUBLE AS revenue_change,
  coalesce(b.d, 0)::BIGINT AS delayed_before, coalesce(a.d, 0)::BIGINT AS delayed_after,
  coalesce(b.s, 0)::BIGINT AS breaches_before, coalesce(a.s, 0)::BIGINT AS breaches_after
FROM b FULL JOIN a ON a.month = b.month ORDER BY month
