-- Orders of the same customer in the 90 days after each order, matched pair by pair.
WITH o AS (SELECT row_number() OVER () AS k, customer_id, team, sla_breach, date, revenue_clean FROM clean),
j AS (SELECT * FROM o WHERE date + INTERVAL 90 DAY <= (SELECT max(date) FROM o)),
f AS (SELECT j.k, j.team, j.sla_breach, count(o.k) AS followed, coalesce(sum(o.revenue_clean), 0) AS revenue
      FROM j LEFT JOIN o ON o.customer_id = j.customer_id AND o.date > j.date AND o.date <= j.date + INTERVAL 90 DAY
      GROUP BY j.k, j.team, j.sla_breach)
SELECT team, sla_breach, count(*) AS orders, count(*) FILTER (WHERE followed > 0) AS returned,
  ((2000 * count(*) FILTER (WHERE followed > 0) + count(*)) // (2 * count(*))) / 10.0 AS return_rate_pct,
  avg(revenue) AS revenue_after
FROM f GROUP BY team, sla_breach ORDER BY team, sla_breach
