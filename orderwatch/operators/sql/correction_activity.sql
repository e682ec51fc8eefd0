-- Per month of correction: corrections, updates, deletes, orders touched, unknown orders, redelivered copies.
WITH m AS (SELECT correction_id, count(*) AS copies, first(order_id) AS order_id, first(change_kind) AS change_kind,
                  first(strftime(corrected_at AT TIME ZONE 'UTC', '%Y-%m')) AS month
           FROM order_corrections GROUP BY correction_id),
k AS (SELECT DISTINCT order_id FROM order_feed WHERE order_id IS NOT NULL)
SELECT month, count(*) AS corrections,
  count(*) FILTER (WHERE change_kind = 'update') AS updates,
  count(*) FILTER (WHERE change_kind = 'delete') AS deletes,
  count(DISTINCT m.order_id) AS orders_touched,
  count(*) FILTER (WHERE k.order_id IS NULL) AS for_unknown_orders,
  (sum(copies) - count(*))::BIGINT AS redelivered_copies
FROM m LEFT JOIN k ON m.order_id = k.order_id
GROUP BY month ORDER BY month
