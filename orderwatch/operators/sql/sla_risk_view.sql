-- Breach rates per team and region with average processing hours.
SELECT team, region, count(order_id) AS total_orders, coalesce(sum(sla_breach), 0)::BIGINT AS total_breaches,
  CASE WHEN count(order_id) > 0 THEN ((2000 * (coalesce(sum(sla_breach), 0)) + (count(order_id))) // (2 * (count(order_id)))) / 10.0 END AS breach_rate_pct,
  (CASE WHEN (count(processing_time_hrs)) = 0 THEN NULL ELSE sign(((sum((processing_time_hrs)::DECIMAL(38,10))) * 10000000000)::HUGEINT) * ((abs(((sum((processing_time_hrs)::DECIMAL(38,10))) * 10000000000)::HUGEINT * 100) // ((count(processing_time_hrs))::HUGEINT * 10000000000)) + CASE WHEN 2 * (abs(((sum((processing_time_hrs)::DECIMAL(38,10))) * 10000000000)::HUGEINT * 100) % ((count(processing_time_hrs))::HUGEINT * 10000000000)) > ((count(processing_time_hrs))::HUGEINT * 10000000000) OR (2 * (abs(((sum((processing_time_hrs)::DECIMAL(38,10))) * 10000000000)::HUGEINT * 100) % ((count(processing_time_hrs))::HUGEINT * 10000000000)) = ((count(processing_time_hrs))::HUGEINT * 10000000000) AND (abs(((sum((processing_time_hrs)::DECIMAL(38,10))) * 10000000000)::HUGEINT * 100) // ((count(processing_time_hrs))::HUGEINT * 10000000000)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END) AS avg_processing_hrs
FROM clean GROUP BY team, region ORDER BY breach_rate_pct DESC, team, region NULLS FIRST
