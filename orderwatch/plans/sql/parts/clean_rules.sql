-- Clean orders from kept, which holds each order once: fill revenue by region median and hours by
-- table median, label missing teams, flag and cap revenue at p99, derive features.
WITH region_median AS (
  SELECT region, quantile_cont(revenue, 0.5) AS med
  FROM kept WHERE region IS NOT NULL AND revenue IS NOT NULL GROUP BY region
),
filled AS (
  SELECT k.* REPLACE (
      coalesce(k.revenue, r.med) AS revenue,
      coalesce(k.processing_time_hrs, (SELECT quantile_cont(processing_time_hrs, 0.5) FROM kept)) AS processing_time_hrs,
      coalesce(k.team, 'Unassigned') AS team)
  FROM kept k LEFT JOIN region_median r ON k.region = r.region
),
flagged AS (
  SELECT f.*,
    CASE WHEN f.revenue > c.p THEN 1 ELSE 0 END AS revenue_flag,
    CASE WHEN f.revenue > c.p THEN c.p ELSE f.revenue END AS revenue_clean
  FROM filled f, (SELECT quantile_cont(revenue, 0.99) AS p FROM filled) c
)
SELECT ingest_seq, order_id, date, region, team, category, revenue, cost, processing_time_hrs,
  units_processed, customer_id, status, sla_breach, revenue_flag, revenue_clean,
  revenue_clean - cost AS profit,
  CASE WHEN revenue_clean = 0 THEN 0.0
       ELSE coalesce((revenue_clean - cost) * 100.0 / revenue_clean, 0.0) END AS profit_margin,
  strftime(date, '%Y-%m') AS month,
  strftime(date, '%Y') || 'Q' || quarter(date) AS quarter,
  weekofyear(date)::INTEGER AS week,
  CASE WHEN status = 'Delayed' THEN 1 ELSE 0 END AS is_delayed,
  CASE WHEN processing_time_hrs = 0 OR processing_time_hrs IS NULL THEN NULL
       ELSE round_even(units_processed / processing_time_hrs * 100, 0) / 100 END AS efficiency_score
FROM flagged
