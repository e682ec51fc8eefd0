-- Every raw order's date text and its parsed time; unparseable text fails.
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
SELECT ingest_seq, date AS date_text,
  CASE WHEN ts IS NULL THEN error('unparseable order date: ' || date) ELSE ts END AS date
FROM parsed
