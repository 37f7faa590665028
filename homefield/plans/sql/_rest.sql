SELECT league, season_start, match_date, home_team, away_team,
  max(CASE WHEN side = 'home' THEN rest END) AS rest_home, max(CASE WHEN side = 'away' THEN rest END) AS rest_away,
  max(CASE WHEN side = 'home' THEN rest_any END) AS rest_home_any, max(CASE WHEN side = 'away' THEN rest_any END) AS rest_away_any
FROM (
  SELECT *,
    CAST(match_date - lag(match_date) OVER (PARTITION BY league, season_start, team ORDER BY match_date, league, season_start, home_team, away_team) AS INTEGER) AS rest,
    CAST(match_date - lag(match_date) OVER (PARTITION BY team ORDER BY match_date, league, season_start, home_team, away_team) AS INTEGER) AS rest_any
  FROM ({trows})
) GROUP BY ALL
