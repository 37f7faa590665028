WITH p AS (
  SELECT season_start, home_goals, away_goals,
    CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS hp,
    CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS ap
  FROM {matches} m
)
SELECT season_start, count(*) AS n, avg(hp) AS home_ppg, avg(ap) AS away_ppg,
  avg(home_goals) AS home_goals_mean, avg(away_goals) AS away_goals_mean,
  CASE WHEN count(*) >= 2 THEN avg(hp - ap) END AS delta_ppg,
  CASE WHEN count(*) >= 2 THEN avg(hp - ap) - 1.959964 * stddev_samp(hp - ap) / sqrt(count(*)) END AS ci_low,
  CASE WHEN count(*) >= 2 THEN avg(hp - ap) + 1.959964 * stddev_samp(hp - ap) / sqrt(count(*)) END AS ci_high
FROM p GROUP BY season_start
