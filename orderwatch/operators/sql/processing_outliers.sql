-- Orders above mean + 3 population deviations of processing hours.
SELECT order_id, date, team, region, processing_time_hrs, status
FROM clean, (SELECT avg(processing_time_hrs) + 3 * stddev_pop(processing_time_hrs) AS t FROM clean) x
WHERE processing_time_hrs > x.t
ORDER BY processing_time_hrs DESC, order_id
