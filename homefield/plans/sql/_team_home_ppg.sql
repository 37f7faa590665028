SELECT league, season_start, home_team AS team, count(*) AS home_games,
  avg(CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) AS home_ppg
FROM {matches} m GROUP BY league, season_start, home_team
