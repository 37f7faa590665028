WITH p AS (
  SELECT league,
    CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS hp,
    CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS ap,
    home_goals - away_goals AS gd
  FROM {matches} m
), g AS (
  SELECT league, count(*) AS n, avg(hp) AS home_ppg, avg(ap) AS away_ppg, avg(hp - ap) AS mu,
         stddev_samp(hp - ap) AS s, avg(gd) AS goal_diff_mean
  FROM p GROUP BY ROLLUP (league)
), t AS (
  SELECT *, CASE WHEN n >= 3 AND s > 0 THEN mu / (s / sqrt(n)) END AS t_stat FROM g
), e AS (
  -- erfc(|t| / sqrt 2) by the Chebyshev fit of Numerical Recipes (relative error below 1.2e-7)
  SELECT *, abs(t_stat) / sqrt(2) AS x, 1.0 / (1.0 + 0.5 * abs(t_stat) / sqrt(2)) AS tt FROM t
), pv AS (
  SELECT *, tt * exp(-x * x - 1.26551223 + tt * (1.00002368 + tt * (0.37409196 + tt * (0.09678418 +
         tt * (-0.18628806 + tt * (0.27886807 + tt * (-1.13520398 + tt * (1.48851587 +
         tt * (-0.82215223 + tt * 0.17087277))))))))) AS p_two
  FROM e
)
SELECT league, n, home_ppg, away_ppg,
  CASE WHEN n >= 2 THEN mu END AS delta_ppg, goal_diff_mean,
  CASE WHEN n >= 2 THEN mu - 1.959964 * s / sqrt(n) END AS ci_low,
  CASE WHEN n >= 2 THEN mu + 1.959964 * s / sqrt(n) END AS ci_high,
  t_stat, p_two,
  CASE WHEN mu > 0 THEN p_two / 2 ELSE 1 - p_two / 2 END AS p_one,
  CASE WHEN n >= 3 AND s > 0 THEN mu / s END AS cohens_d
FROM pv
