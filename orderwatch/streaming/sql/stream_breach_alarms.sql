-- Load batches that bring a team far more SLA breaches than its record in all earlier batches.
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) AS rn
                          FROM order_feed WHERE order_id IS NOT NULL) WHERE rn = 1),
g AS (SELECT batch_id, coalesce(team, 'Unassigned') AS team, count(*)::HUGEINT AS n, sum(sla_breach)::HUGEINT AS b
      FROM f GROUP BY 1, 2),
h AS (SELECT *, sum(n) OVER w AS n0, sum(b) OVER w AS b0 FROM g
      WINDOW w AS (PARTITION BY team ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
x AS (SELECT batch_id, team, n::HUGEINT AS n, b::HUGEINT AS b, n0::HUGEINT AS n0, b0::HUGEINT AS b0 FROM h WHERE n0 > 0)
SELECT batch_id, team, n::BIGINT AS orders, b::BIGINT AS breaches,
  ((2000 * b + n) // (2 * n))::BIGINT / 10.0 AS breach_rate_pct,
  ((2000 * b0 + n0) // (2 * n0))::BIGINT / 10.0 AS earlier_rate_pct
FROM x WHERE b * n0 > n * b0 AND (b * n0 - n * b0) * (b * n0 - n * b0) > 9 * n * b0 * (n0 - b0)
ORDER BY batch_id, team
