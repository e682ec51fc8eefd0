-- Combinations of attributes whose breaches lie over three deviations above every parent's rate.
WITH g AS (SELECT grouping(region) AS gr, grouping(team) AS gt, grouping(category) AS gc, grouping(quarter) AS gq,
             region, team, category, quarter, count(*)::HUGEINT AS n, sum(sla_breach)::HUGEINT AS b
           FROM clean GROUP BY CUBE (region, team, category, quarter)),
p AS (SELECT g.*, q.n AS pn, q.b AS pb FROM g JOIN g q
      ON q.gr + q.gt + q.gc + q.gq = g.gr + g.gt + g.gc + g.gq + 1
     AND q.gr >= g.gr AND q.gt >= g.gt AND q.gc >= g.gc AND q.gq >= g.gq
     AND (q.gr = 1 OR q.region IS NOT DISTINCT FROM g.region) AND (q.gt = 1 OR q.team IS NOT DISTINCT FROM g.team)
     AND (q.gc = 1 OR q.category IS NOT DISTINCT FROM g.category) AND (q.gq = 1 OR q.quarter IS NOT DISTINCT FROM g.quarter))
SELECT concat_ws(',', CASE WHEN gr = 0 THEN 'region' END, CASE WHEN gt = 0 THEN 'team' END,
    CASE WHEN gc = 0 THEN 'category' END, CASE WHEN gq = 0 THEN 'quarter' END) AS attributes,
  region, team, category, quarter, n::BIGINT AS orders, b::BIGINT AS breaches,
  ((2000 * b + n) // (2 * n)) / 10.0 AS breach_rate_pct, max((2000 * pb + pn) // (2 * pn)) / 10.0 AS parent_rate_pct
FROM p GROUP BY gr, gt, gc, gq, region, team, category, quarter, n, b
HAVING bool_and(b * pn > n * pb AND (b * pn - n * pb) * (b * pn - n * pb) > 9 * n * pb * (pn - pb))
ORDER BY attributes, region, team, category, quarter
