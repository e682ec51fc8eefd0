-- Monthly counts over the orders passed on by the order stream.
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
  FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) AS rn FROM order_feed WHERE order_id IS NOT NULL) WHERE rn = 1)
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
)
SELECT strftime(ts, '%Y-%m') AS month, count(*) AS orders,
  count(*) FILTER (WHERE status = 'Delayed') AS delayed,
  coalesce(sum(sla_breach), 0)::BIGINT AS breaches,
  round_even(coalesce(sum(CASE WHEN isnan(revenue) OR isinf(revenue) THEN NULL ELSE revenue END::DECIMAL(38,10)), 0), 2)::DOUBLE
    AS raw_revenue
FROM parsed GROUP BY 1 ORDER BY 1
