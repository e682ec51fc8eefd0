-- Each order's latest version after all corrections; deleted orders absent.
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) AS rn
                          FROM order_feed WHERE order_id IS NOT NULL) WHERE rn = 1),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY correction_id ORDER BY corrected_at) AS rn
                     FROM order_corrections) WHERE rn = 1),
w AS (SELECT * FROM (SELECT * EXCLUDE (rn), row_number() OVER (PARTITION BY order_id
                       ORDER BY corrected_at DESC, correction_id DESC) AS rn FROM c) WHERE rn = 1)
SELECT coalesce(w.order_id, f.order_id) AS order_id,
  CASE WHEN w.order_id IS NOT NULL THEN w.date ELSE f.date END AS date,
  CASE WHEN w.order_id IS NOT NULL THEN w.region ELSE f.region END AS region,
  CASE WHEN w.order_id IS NOT NULL THEN w.team ELSE f.team END AS team,
  CASE WHEN w.order_id IS NOT NULL THEN w.category ELSE f.category END AS category,
  CASE WHEN w.order_id IS NOT NULL THEN w.revenue ELSE f.revenue END AS revenue,
  CASE WHEN w.order_id IS NOT NULL THEN w.cost ELSE f.cost END AS cost,
  CASE WHEN w.order_id IS NOT NULL THEN w.processing_time_hrs ELSE f.processing_time_hrs END AS processing_time_hrs,
  CASE WHEN w.order_id IS NOT NULL THEN w.units_processed ELSE f.units_processed END AS units_processed,
  CASE WHEN w.order_id IS NOT NULL THEN w.customer_id ELSE f.customer_id END AS customer_id,
  CASE WHEN w.order_id IS NOT NULL THEN w.status ELSE f.status END AS status,
  CASE WHEN w.order_id IS NOT NULL THEN w.sla_breach ELSE f.sla_breach END AS sla_breach,
  w.corrected_at AS version_at,
  CASE WHEN w.order_id IS NULL THEN 'feed' ELSE 'correction' END AS source
FROM f FULL OUTER JOIN w ON f.order_id = w.order_id
WHERE w.change_kind IS DISTINCT FROM 'delete'
ORDER BY order_id
