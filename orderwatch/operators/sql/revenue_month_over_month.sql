-- Capped revenue per month beside the previous month present.
SELECT month,
  round_even(s, 2)::DOUBLE AS this_month_revenue,
  round_even(lag(s) OVER (ORDER BY month), 2)::DOUBLE AS last_month_revenue,
  round_even(s - lag(s) OVER (ORDER BY month), 2)::DOUBLE AS revenue_difference
FROM (SELECT month, sum(revenue_clean::DECIMAL(38,10)) AS s FROM clean GROUP BY month)
ORDER BY month
