WITH x AS (SELECT * FROM ({xpts})),
a AS (SELECT league, count(*) AS n_all FROM {matches} m GROUP BY league)
SELECT x.league, count(*) AS n, avg((3 * p_home_win + p_draw) - (3 * p_away_win + p_draw)) AS mean_xpts_diff,
  avg(CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 0 ELSE -3 END) AS mean_delta,
  count(*) / any_value(a.n_all) AS coverage
FROM x JOIN a USING (league) GROUP BY x.league
