-- How long after each month's end its orders keep arriving, each order by its first delivery.
WITH first AS (
  SELECT d.date, f.loaded_at::TIMESTAMP AS loaded_at,
    row_number() OVER (PARTITION BY f.order_id ORDER BY f.ingest_seq) AS rn
  FROM order_feed f JOIN parse_order_dates d ON d.ingest_seq = f.ingest_seq WHERE f.order_id IS NOT NULL),
w AS (SELECT strftime(date, '%Y-%m') AS month,
        greatest(0, ceil(epoch_us(loaded_at - (date_trunc('month', date)::TIMESTAMP + INTERVAL 1 MONTH)) / 86400000000))::INT AS wait
      FROM first WHERE rn = 1)
SELECT month, count(*) AS orders, count(*) FILTER (WHERE wait > 0) AS late,
  (list_sort(list(wait)))[((99 * count(*) + 99) // 100)::INT] AS days_to_99_pct, max(wait) AS days_to_all
FROM w GROUP BY month ORDER BY month
