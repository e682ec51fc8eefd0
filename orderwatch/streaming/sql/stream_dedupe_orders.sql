-- Each order's first delivery, as passed on by the order stream.
WITH first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) AS rn
                                   FROM order_feed WHERE order_id IS NOT NULL) WHERE rn = 1)
SELECT * FROM first ORDER BY order_id
