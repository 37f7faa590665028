SELECT league, season_start, team, sum(hg) AS home_games, sum(ag) AS away_games, sum(hp) AS home_points, sum(ap) AS away_points
FROM (
  SELECT league, season_start, home_team AS team, 1 AS hg, 0 AS ag, CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS hp, 0 AS ap FROM {matches} m1
  UNION ALL
  SELECT league, season_start, away_team, 0, 1, 0, CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END FROM {matches} m2
) GROUP BY league, season_start, team
