-- Per team and month of first delivery: orders corrected, changed in status and deleted since.
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) AS rn
                          FROM order_feed WHERE order_id IS NOT NULL) WHERE rn = 1),
w AS (SELECT order_id, arg_max(change_kind, (corrected_at, correction_id)) AS change_kind,
        arg_max({'s': status}, (corrected_at, correction_id)).s AS status FROM order_corrections GROUP BY order_id)
SELECT coalesce(f.team, 'Unassigned') AS team, strftime(d.date, '%Y-%m') AS month, count(*) AS orders,
  count(w.order_id) AS corrected_orders,
  count(*) FILTER (w.change_kind = 'update' AND w.status IS DISTINCT FROM f.status) AS status_changed,
  count(*) FILTER (w.change_kind = 'delete') AS deleted_orders
FROM f JOIN parse_order_dates d ON d.ingest_seq = f.ingest_seq LEFT JOIN w ON w.order_id = f.order_id
GROUP BY 1, 2 ORDER BY status_changed DESC, team, month
