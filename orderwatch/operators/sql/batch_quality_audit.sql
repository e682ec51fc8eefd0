-- Per load batch: missing values, negatives, repeated orders, late rows.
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
  SELECT * EXCLUDE (is_iso, is_num, p1, p2, p3, p4, p5, p6),
    CASE
      WHEN is_iso THEN try(make_timestamp(p1::BIGINT, p2::BIGINT, p3::BIGINT, p4, p5, p6::DOUBLE))
      WHEN is_num THEN coalesce(
        try(make_timestamp(p3::BIGINT, p2::BIGINT, p1::BIGINT, p4, p5, p6::DOUBLE)),
        try(make_timestamp(p3::BIGINT, p1::BIGINT, p2::BIGINT, p4, p5, p6::DOUBLE)))
    END AS ts
  FROM parts
)
, f AS (SELECT order_id, min(ingest_seq) AS first_seq FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT batch_id, count(*) AS rows,
  count(*) FILTER (WHERE (revenue IS NULL OR isnan(revenue) OR isinf(revenue))) AS missing_revenue,
  count(*) FILTER (WHERE (processing_time_hrs IS NULL OR isnan(processing_time_hrs) OR isinf(processing_time_hrs))) AS missing_hours,
  count(*) FILTER (WHERE team IS NULL) AS missing_team,
  count(*) FILTER (WHERE revenue < 0 AND NOT isinf(revenue)) AS negative_revenue,
  count(*) FILTER (WHERE p.order_id IS NOT NULL AND p.ingest_seq > f.first_seq) AS repeat_orders,
  count(*) FILTER (WHERE (loaded_at AT TIME ZONE 'UTC') > ts + INTERVAL 3 DAY) AS late_rows,
  CASE WHEN count(*) FILTER (WHERE revenue < 0 AND NOT isinf(revenue)) = 0
        AND count(*) FILTER (WHERE p.order_id IS NOT NULL AND p.ingest_seq > f.first_seq) = 0
       THEN 'PASSED' ELSE 'ISSUES FOUND' END AS status
FROM parsed p LEFT JOIN f ON p.order_id = f.order_id
GROUP BY batch_id ORDER BY batch_id
