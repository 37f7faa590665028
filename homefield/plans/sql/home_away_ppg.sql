WITH t AS ({side_totals})
SELECT league, season_start, team, home_games, away_games,
  CASE WHEN home_games > 0 THEN home_points / home_games END AS home_ppg,
  CASE WHEN away_games > 0 THEN away_points / away_games END AS away_ppg,
  (home_points + away_points) / (home_games + away_games) AS total_ppg
FROM t
