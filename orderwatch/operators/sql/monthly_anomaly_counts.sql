-- Orders caught by each anomaly rule per month.
WITH t AS (SELECT avg(revenue_clean) + 3 * stddev_pop(revenue_clean) AS tr,
                  avg(processing_time_hrs) + 3 * stddev_pop(processing_time_hrs) AS th,
                  quantile_cont(processing_time_hrs, 0.9) AS p FROM clean)
SELECT month, count(*) AS orders, coalesce(sum(revenue_flag), 0)::BIGINT AS revenue_flagged,
  count(*) FILTER (WHERE revenue_clean > t.tr) AS revenue_spikes,
  count(*) FILTER (WHERE processing_time_hrs > t.th) AS processing_outliers,
  count(*) FILTER (WHERE processing_time_hrs > t.p) AS slow_orders
FROM clean, t GROUP BY month ORDER BY month
