-- Typed order rows of the landed CSV lines that pass every rule.
WITH data AS (
  SELECT file_name, line_no, line, landed_at,
    regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS f
  FROM feed_lines WHERE line_no > 1 AND line <> ''
),
unq AS (
  SELECT *, len(f) AS n, list_transform(f, lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS u FROM data
),
tok AS (
  SELECT file_name, line_no, line, landed_at, n,
    CASE WHEN u[1] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE u[1] END AS t_order_id,
    CASE WHEN u[2] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE u[2] END AS t_date,
    CASE WHEN u[3] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE u[3] END AS t_region,
    CASE WHEN u[4] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE u[4] END AS t_team,
    CASE WHEN u[5] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE u[5] END AS t_category,
    CASE WHEN u[6] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE u[6] END AS t_revenue,
    CASE WHEN u[7] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE u[7] END AS t_cost,
    CASE WHEN u[8] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE u[8] END AS t_processing_time_hrs,
    CASE WHEN u[9] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE u[9] END AS t_units_processed,
    CASE WHEN u[10] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE u[10] END AS t_customer_id,
    CASE WHEN u[11] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE u[11] END AS t_status,
    CASE WHEN u[12] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE u[12] END AS t_sla_breach
  FROM unq
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_order_id, '[+-]?[0-9]+') THEN try_cast(t_order_id AS BIGINT) END AS order_id, CASE WHEN regexp_full_match(t_units_processed, '[+-]?[0-9]+') THEN try_cast(t_units_processed AS BIGINT) END AS units_processed,
    CASE WHEN regexp_full_match(t_customer_id, '[+-]?[0-9]+') THEN try_cast(t_customer_id AS BIGINT) END AS customer_id, CASE WHEN regexp_full_match(t_sla_breach, '[+-]?[0-9]+') THEN try_cast(t_sla_breach AS INTEGER) END AS sla_breach,
    CASE WHEN t_revenue IN ('inf', 'Inf') THEN 'inf'::DOUBLE WHEN t_revenue = '-inf' THEN '-inf'::DOUBLE WHEN regexp_full_match(t_revenue, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(t_revenue AS DOUBLE) END AS revenue, CASE WHEN t_cost IN ('inf', 'Inf') THEN 'inf'::DOUBLE WHEN t_cost = '-inf' THEN '-inf'::DOUBLE WHEN regexp_full_match(t_cost, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(t_cost AS DOUBLE) END AS cost, CASE WHEN t_processing_time_hrs IN ('inf', 'Inf') THEN 'inf'::DOUBLE WHEN t_processing_time_hrs = '-inf' THEN '-inf'::DOUBLE WHEN regexp_full_match(t_processing_time_hrs, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(t_processing_time_hrs AS DOUBLE) END AS processing_time_hrs,
    regexp_split_to_array(t_date, '[-/ T:]') AS dp, t_date AS d
  FROM tok
),
dated AS (
  SELECT *, CASE
      WHEN regexp_full_match(d, '(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d{1,2}):(\d{2}):(\d{2})') THEN
        try(make_timestamp(dp[1]::BIGINT, dp[2]::BIGINT, dp[3]::BIGINT, dp[4]::BIGINT, dp[5]::BIGINT, dp[6]::DOUBLE))
      WHEN regexp_full_match(d, '(\d{1,2})[-/](\d{1,2})[-/](\d{4})( (\d{1,2}):(\d{2})(:(\d{2}))?)?') THEN coalesce(
        try(make_timestamp(dp[3]::BIGINT, dp[2]::BIGINT, dp[1]::BIGINT, coalesce(try_cast(dp[4] AS BIGINT), 0),
                           coalesce(try_cast(dp[5] AS BIGINT), 0), coalesce(try_cast(dp[6] AS DOUBLE), 0))),
        try(make_timestamp(dp[3]::BIGINT, dp[1]::BIGINT, dp[2]::BIGINT, coalesce(try_cast(dp[4] AS BIGINT), 0),
                           coalesce(try_cast(dp[5] AS BIGINT), 0), coalesce(try_cast(dp[6] AS DOUBLE), 0))))
    END AS pdate FROM typed
),
judged AS (
  SELECT *, (n = 12
    AND (t_order_id IS NULL OR order_id IS NOT NULL) AND (t_units_processed IS NULL OR units_processed IS NOT NULL)
    AND (t_customer_id IS NULL OR customer_id IS NOT NULL) AND (t_sla_breach IS NULL OR sla_breach IS NOT NULL)
    AND (t_revenue IS NULL OR revenue IS NOT NULL) AND (t_cost IS NULL OR cost IS NOT NULL)
    AND (t_processing_time_hrs IS NULL OR processing_time_hrs IS NOT NULL)
    AND pdate IS NOT NULL) AS ok
  FROM dated
)
SELECT file_name, line_no, order_id, pdate AS date, t_region AS region, t_team AS team, t_category AS category,
  revenue, cost, processing_time_hrs, units_processed, customer_id, t_status AS status, sla_breach
FROM judged WHERE ok ORDER BY file_name, line_no
