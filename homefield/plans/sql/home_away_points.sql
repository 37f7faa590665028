WITH t AS ({side_totals})
SELECT league, season_start, team, home_points, away_points, home_points + away_points AS total_points,
  CAST(row_number() OVER (PARTITION BY league, season_start ORDER BY home_points + away_points DESC, team) AS INTEGER) AS position
FROM t
