-- Rows more than seven days behind the greatest order time of earlier load batches.
WITH parts AS (
  SELECT *,
    regexp_full_match(date, '(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d{1,2}):(\d{2}):(\d{2})') AS is_iso,
    regexp_full_match(date, '(\d{1,2})[-/](\d{1,2})[-/](\d{4})( (\d{1,2}):(\d{2})(:(\d{2}))?)?') AS is_num,
    regexp_extract(date, '^(\d+)[-/](\d+)[-/](\d+)(?:[ T](\d+):(\d+)(?::(\d+))?)?$', 1) AS p1,
    regexp_extract(date, '^(\d+)[-/](\d+)[-/](\d+)(?:[ T](\d+):(\d+)(?::(\d+))?)?$', 2) AS p2,
    regexp_extract(date, '^(\d+)[-/](\d+)[-/](\d+)(?:[ T](\d+):(\d+)(?::(\d+))?)?$', 3) AS p3,
    coalesce(try_cast(nullif(regexp_extract(date, '^(\d+)[-/](\d+)[-/](\d+)(?:[ T](\d+):(\d+)(?::(\d+))?)?$', 4), '') AS BIGINT), 0) AS p4,
    coalesce(try_cast(nullif(regexp_extract(date, '^(\d+)[-/](\d+)[-/](\d+)(?:[ T](\d+):(\d+)(?::(\d+))?)?$', 5), '') AS BIGINT), 0) AS p5,
    coalesce(try_cast(nullif(regexp_extract(date, '^(\d+)[-/](\d+)[-/](\d+)(?:[ T](\d+):(\d+)(?::(\d+))?)?$', 6), '') AS BIGINT), 0) AS p6
  FROM order_feed
),
parsed AS (
  SELECT ingest_seq, order_id, date AS date_text, region, team, category, revenue, cost, processing_time_hrs,
    units_processed, customer_id, status, sla_breach, batch_id, loaded_at,
    CASE
      WHEN is_iso THEN try(make_timestamp(p1::BIGINT, p2::BIGINT, p3::BIGINT, p4, p5, p6::DOUBLE))
      WHEN is_num THEN coalesce(
        try(make_timestamp(p3::BIGINT, p2::BIGINT, p1::BIGINT, p4, p5, p6::DOUBLE)),
        try(make_timestamp(p3::BIGINT, p1::BIGINT, p2::BIGINT, p4, p5, p6::DOUBLE)))
    END AS ts
  FROM parts
),
b AS (SELECT batch_id, max(ts) AS mx FROM parsed GROUP BY batch_id),
w AS (SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             - INTERVAL 7 DAY AS watermark FROM b)
SELECT p.ingest_seq, p.order_id, p.batch_id, p.ts AS date, w.watermark
FROM parsed p JOIN w ON p.batch_id = w.batch_id
WHERE p.ts < w.watermark ORDER BY p.ingest_seq
