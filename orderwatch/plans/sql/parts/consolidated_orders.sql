-- Each order's latest correction, else its first delivery by the feed, else by a landed file.
WITH deliveries AS (
  SELECT 1 AS rank, f.* REPLACE (d.date AS date), NULL AS landed_at, NULL AS file_name, NULL AS line_no, 'feed' AS source
  FROM order_feed f JOIN parse_order_dates d ON d.ingest_seq = f.ingest_seq
  UNION ALL BY NAME
  SELECT 2 AS rank, i.*, l.landed_at, 'file' AS source
  FROM ingest_raw_csv i JOIN feed_lines l ON l.file_name = i.file_name AND l.line_no = i.line_no),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
            ORDER BY rank, ingest_seq, landed_at, file_name, line_no) AS rn
          FROM deliveries WHERE order_id IS NOT NULL) WHERE rn = 1),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
           ORDER BY corrected_at DESC, correction_id DESC) AS rn FROM order_corrections) WHERE rn = 1),
latest AS (
  SELECT * REPLACE (coalesce(
    try_strptime(date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']),
    try_strptime(replace(date, '/', '-'), ['%d-%m-%Y', '%d-%m-%Y %H:%M', '%d-%m-%Y %H:%M:%S']),
    try_strptime(replace(date, '/', '-'), ['%m-%d-%Y', '%m-%d-%Y %H:%M', '%m-%d-%Y %H:%M:%S'])) AS date), 'correction' AS source FROM last WHERE change_kind = 'update'
  UNION ALL BY NAME
  SELECT * FROM first WHERE order_id NOT IN (SELECT order_id FROM last))
SELECT NULL::BIGINT AS ingest_seq, order_id, date, region, team, category,
  CASE WHEN NOT isnan(revenue) AND NOT isinf(revenue) THEN revenue END AS revenue,
  CASE WHEN NOT isnan(cost) AND NOT isinf(cost) THEN cost END AS cost,
  CASE WHEN NOT isnan(processing_time_hrs) AND NOT isinf(processing_time_hrs) THEN processing_time_hrs END AS processing_time_hrs,
  units_processed, customer_id, status, sla_breach, source
FROM latest
