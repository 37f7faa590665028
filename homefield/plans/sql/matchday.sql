SELECT league, season_start, match_date, home_team, away_team,
  CAST(max(CASE WHEN side = 'home' THEN no END) AS INTEGER) AS home_no, CAST(max(CASE WHEN side = 'away' THEN no END) AS INTEGER) AS away_no,
  CAST(least(max(CASE WHEN side = 'home' THEN no END), max(CASE WHEN side = 'away' THEN no END)) AS INTEGER) AS matchday
FROM (
  SELECT *, row_number() OVER (PARTITION BY league, season_start, team ORDER BY match_date, league, season_start, home_team, away_team) AS no
  FROM ({trows})
) GROUP BY ALL
