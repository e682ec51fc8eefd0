-- Missing values and distribution shifts of each load month against the month before.
WITH v AS (
  SELECT strftime(loaded_at::TIMESTAMP, '%Y-%m') AS month, unnest([
    {'c': 'region', 't': region, 'x': NULL::DOUBLE}, {'c': 'team', 't': team, 'x': NULL},
    {'c': 'category', 't': category, 'x': NULL}, {'c': 'status', 't': status, 'x': NULL},
    {'c': 'revenue', 't': NULL, 'x': revenue}, {'c': 'cost', 't': NULL, 'x': cost},
    {'c': 'processing_time_hrs', 't': NULL, 'x': processing_time_hrs},
    {'c': 'units_processed', 't': NULL, 'x': units_processed::DOUBLE}]) AS s FROM order_feed),
r AS (SELECT month, s.c AS c, s.t AS t, CASE WHEN isfinite(s.x) THEN s.x END AS x FROM v),
m AS (SELECT *, lag(month) OVER w AS before, lag(n) OVER w AS n0, lag(present) OVER w AS present0
      FROM (SELECT month, c, count(*) AS n, count(*) FILTER (WHERE t IS NOT NULL OR x IS NOT NULL) AS present FROM r GROUP BY month, c)
      WINDOW w AS (PARTITION BY c ORDER BY month)),
k AS (SELECT m.month, m.c, r.t, r.x,
        count(*) FILTER (WHERE r.month = m.month) / m.present - count(*) FILTER (WHERE r.month = m.before) / m.present0 AS change
      FROM m JOIN r ON r.c = m.c AND r.month IN (m.month, m.before)
      WHERE m.before IS NOT NULL AND (r.t IS NOT NULL OR r.x IS NOT NULL) GROUP BY m.month, m.c, r.t, r.x, m.present, m.present0),
d AS (SELECT month, c, t, abs(change) AS moved, abs(sum(change) OVER (PARTITION BY month, c, t IS NULL ORDER BY x)) AS gap FROM k),
s AS (SELECT month, c, CASE WHEN count(t) > 0 THEN sum(moved) / 2 ELSE max(gap) END AS shift FROM d GROUP BY month, c)
SELECT m.month, m.c AS column_name, ((2000 * (m.n - m.present) + m.n) // (2 * m.n)) / 10.0 AS missing_pct,
  ((2000 * (m.n0 - m.present0) + m.n0) // (2 * m.n0)) / 10.0 AS previous_missing_pct,
  CASE WHEN m.present > 0 AND m.present0 > 0 THEN s.shift END AS shift
FROM m LEFT JOIN s ON s.month = m.month AND s.c = m.c WHERE m.before IS NOT NULL ORDER BY m.month, m.c
