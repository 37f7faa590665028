WITH t AS (
  SELECT *, CASE WHEN distance_km > 0 AND distance_km <= 200 THEN 1 WHEN distance_km > 200 AND distance_km <= 500 THEN 2
    WHEN distance_km > 500 AND distance_km <= 1000 THEN 3 WHEN distance_km > 1000 AND distance_km <= 2000 THEN 4 END AS class
  FROM ({travel})
)
SELECT CAST(class AS INTEGER) AS class, CAST([0, 200, 500, 1000, 2000][class] AS DOUBLE) AS lo, CAST([0, 200, 500, 1000, 2000][class + 1] AS DOUBLE) AS hi,
  count(*) AS n, avg(delta) AS mean_delta, stddev_samp(delta) AS sd, stddev_samp(delta) / sqrt(count(*)) AS se, avg(ap) AS mean_away_pts
FROM t WHERE class IS NOT NULL GROUP BY class
