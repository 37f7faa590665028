WITH v AS (
  SELECT 'home_goals' AS variable, CAST(home_goals AS DOUBLE) AS v FROM {matches} m1
  UNION ALL SELECT 'away_goals', away_goals FROM {matches} m2
  UNION ALL SELECT 'total_goals', home_goals + away_goals FROM {matches} m3
  UNION ALL SELECT 'goal_diff', home_goals - away_goals FROM {matches} m4
),
s AS (
  SELECT variable, count(*) AS count, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min, quantile_cont(v, 0.25) AS q1,
    quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
  FROM v GROUP BY variable
)
SELECT s.*, (SELECT min(v.v) FROM v WHERE v.variable = s.variable AND v.v >= s.q1 - 1.5 * (s.q3 - s.q1)) AS whisker_low,
  (SELECT max(v.v) FROM v WHERE v.variable = s.variable AND v.v <= s.q3 + 1.5 * (s.q3 - s.q1)) AS whisker_high
FROM s
