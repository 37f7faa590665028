SELECT league, season_start, match_date, home_team, away_team,
  CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS home_pts,
  CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS away_pts,
  CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 0 ELSE -3 END AS delta,
  home_goals - away_goals AS goal_diff,
  result = 'H' AS home_win
FROM {matches} m
