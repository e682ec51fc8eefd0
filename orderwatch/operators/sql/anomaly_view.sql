-- Orders flagged above the revenue p99.
SELECT order_id, date, region, team, round_even((revenue) * 100, 0) / 100 AS original_revenue, round_even((revenue_clean) * 100, 0) / 100 AS cleaned_revenue,
  round_even((revenue - revenue_clean) * 100, 0) / 100 AS amount_clipped, profit_margin, status
FROM clean WHERE revenue_flag = 1 ORDER BY revenue DESC, order_id
