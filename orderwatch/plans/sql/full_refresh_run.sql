-- Run summary of a full refresh.
WITH k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) AS rn FROM order_feed)
           WHERE rn = 1),
m AS (SELECT
    (SELECT count(*) FROM order_feed) AS rows_in,
    (SELECT count(*) FROM clean) AS rows_out,
    (SELECT coalesce(sum(revenue_flag), 0) FROM clean) AS anomalies_flagged,
    (SELECT count(*) FILTER (WHERE (k.revenue IS NULL OR isnan(k.revenue) OR isinf(k.revenue)) AND c.revenue IS NOT NULL)
          + count(*) FILTER (WHERE (k.processing_time_hrs IS NULL OR isnan(k.processing_time_hrs) OR isinf(k.processing_time_hrs)) AND c.processing_time_hrs IS NOT NULL)
          + count(*) FILTER (WHERE k.team IS NULL)
     FROM k JOIN clean c ON k.ingest_seq = c.ingest_seq) AS nulls_filled)
SELECT 'rows_in' AS metric, rows_in::BIGINT AS value FROM m
UNION ALL SELECT 'duplicates_removed', (rows_in - rows_out)::BIGINT FROM m
UNION ALL SELECT 'nulls_filled', nulls_filled::BIGINT FROM m
UNION ALL SELECT 'anomalies_flagged', anomalies_flagged::BIGINT FROM m
UNION ALL SELECT 'rows_out', rows_out::BIGINT FROM m
