-- Each order's latest version, with its date parsed and NaN and infinity scrubbed.
SELECT NULL::BIGINT AS ingest_seq, order_id, coalesce(
    try_strptime(date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']),
    try_strptime(replace(date, '/', '-'), ['%d-%m-%Y', '%d-%m-%Y %H:%M', '%d-%m-%Y %H:%M:%S']),
    try_strptime(replace(date, '/', '-'), ['%m-%d-%Y', '%m-%d-%Y %H:%M', '%m-%d-%Y %H:%M:%S'])) AS date, region, team, category,
  CASE WHEN NOT isnan(revenue) AND NOT isinf(revenue) THEN revenue END AS revenue,
  CASE WHEN NOT isnan(cost) AND NOT isinf(cost) THEN cost END AS cost,
  CASE WHEN NOT isnan(processing_time_hrs) AND NOT isinf(processing_time_hrs) THEN processing_time_hrs END AS processing_time_hrs,
  units_processed, customer_id, status, sla_breach, source
FROM upsert_order_corrections
