-- Every version of every order with validity intervals.
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) AS rn
                          FROM order_feed WHERE order_id IS NOT NULL) WHERE rn = 1),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY correction_id ORDER BY corrected_at) AS rn
                     FROM order_corrections) WHERE rn = 1),
v AS (SELECT order_id, 0 AS kind, 'insert' AS change_kind, loaded_at AS valid_from, NULL::BIGINT AS cid,
             status, revenue, processing_time_hrs, sla_breach FROM f
      UNION ALL
      SELECT order_id, 1, change_kind, corrected_at, correction_id, status, revenue, processing_time_hrs, sla_breach
      FROM c),
n AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY kind, valid_from, cid) AS rn,
             max(CASE WHEN kind = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY order_id) AS hf,
             lead(valid_from) OVER (PARTITION BY order_id ORDER BY kind, valid_from, cid) AS valid_to
      FROM v)
SELECT order_id, (rn - hf)::INTEGER AS version, change_kind, valid_from, valid_to,
  (valid_to IS NULL AND change_kind <> 'delete') AS is_current,
  status, revenue, processing_time_hrs, sla_breach
FROM n ORDER BY order_id, version
