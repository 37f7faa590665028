SELECT league, season_start, match_date, home_team, away_team,
  max(CASE WHEN side = 'home' THEN ppg END) AS home_ppg_pre, max(CASE WHEN side = 'away' THEN ppg END) AS away_ppg_pre
FROM (
  SELECT *, avg(pts) OVER (PARTITION BY league, season_start, team ORDER BY match_date, league, season_start, home_team, away_team
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ppg
  FROM ({trows})
) GROUP BY ALL
