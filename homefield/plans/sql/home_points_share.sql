WITH t AS ({side_totals})
SELECT league, season_start, team, home_points, away_points,
  home_points / (home_points + away_points) AS home_share, away_points / (home_points + away_points) AS away_share
FROM t WHERE home_points + away_points > 0
