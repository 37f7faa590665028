SELECT league, season_start, match_date, home_team AS team, away_team AS opponent, 'home' AS side,
  home_goals AS goals_for, away_goals AS goals_against,
  CAST(result = 'H' AS INTEGER) AS win, CAST(result = 'D' AS INTEGER) AS draw, CAST(result = 'A' AS INTEGER) AS loss,
  CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS points
FROM {matches} m
UNION ALL
SELECT league, season_start, match_date, away_team, home_team, 'away',
  away_goals, home_goals,
  CAST(result = 'A' AS INTEGER), CAST(result = 'D' AS INTEGER), CAST(result = 'H' AS INTEGER),
  CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END
FROM {matches} m
