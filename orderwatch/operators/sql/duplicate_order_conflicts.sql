-- Orders delivered more than once, and whether the copies disagree.
SELECT order_id, count(*) AS copies,
  count(DISTINCT (date, region, team, category, revenue, cost, processing_time_hrs, units_processed,
                  customer_id, status, sla_breach)) > 1 AS conflicting,
  min(ingest_seq) AS first_ingest_seq, max(ingest_seq) AS last_ingest_seq,
  arg_min(status, ingest_seq) AS first_status, arg_max(status, ingest_seq) AS last_status
FROM order_feed WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) > 1 ORDER BY order_id
