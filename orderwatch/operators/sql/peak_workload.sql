-- Most orders in process at one moment per team and month, counted afresh at every order's start.
WITH o AS (SELECT team, month, date AS s, date + to_seconds(round(processing_time_hrs * 3600)) AS e FROM clean),
m AS (SELECT team, month, count(*) AS orders, date_trunc('month', min(s))::TIMESTAMP AS first FROM o GROUP BY team, month),
t AS (SELECT team, month, first AS moment FROM m UNION SELECT team, month, s FROM o),
c AS (SELECT t.team, t.month, t.moment, count(o.s) AS open
      FROM t LEFT JOIN o ON o.team = t.team AND o.s <= t.moment AND o.e > t.moment GROUP BY t.team, t.month, t.moment),
p AS (SELECT *, row_number() OVER (PARTITION BY team, month ORDER BY open DESC, moment) AS rn FROM c)
SELECT m.team, m.month, m.orders, p.open AS peak_open, CASE WHEN p.open > 0 THEN p.moment END AS peak_at
FROM m JOIN p ON p.team = m.team AND p.month = m.month AND p.rn = 1 ORDER BY m.team, m.month
