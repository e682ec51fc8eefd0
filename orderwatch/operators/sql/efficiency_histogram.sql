-- Repaired efficiency in 40 equal-width bins.
WITH repaired AS (SELECT * REPLACE (coalesce(efficiency_score,
                 (SELECT quantile_cont(efficiency_score, 0.5) FROM clean)) AS efficiency_score) FROM clean)
, r AS (SELECT CASE WHEN min(efficiency_score) = max(efficiency_score) THEN min(efficiency_score) - 0.5
                 ELSE min(efficiency_score) END AS lo,
            CASE WHEN min(efficiency_score) = max(efficiency_score) THEN max(efficiency_score) + 0.5
                 ELSE max(efficiency_score) END AS hi FROM repaired),
bins AS (SELECT b::INTEGER AS bin, r.lo + (b - 1) * ((r.hi - r.lo) / 40) AS bin_start,
                r.lo + b * ((r.hi - r.lo) / 40) AS bin_end FROM range(1, 41) t(b), r)
SELECT bins.bin, bins.bin_start, bins.bin_end,
  (SELECT count(*) FROM repaired x
   WHERE x.efficiency_score >= bins.bin_start AND (x.efficiency_score < bins.bin_end OR bins.bin = 40))::BIGINT
   AS order_count
FROM bins ORDER BY bin
