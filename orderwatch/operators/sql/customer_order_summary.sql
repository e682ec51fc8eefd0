-- Per-customer order history.
SELECT customer_id, count(*) AS orders, round_even(sum((revenue_clean)::DECIMAL(38,10)), 2)::DOUBLE AS total_revenue,
  coalesce(sum(is_delayed), 0)::BIGINT AS delayed, coalesce(sum(sla_breach), 0)::BIGINT AS breaches,
  min(date) AS first_order, max(date) AS last_order
FROM clean GROUP BY customer_id
