SELECT league, season_start, match_date, home_team, away_team, home_promoted, away_promoted,
  CASE WHEN home_promoted THEN 'Home' WHEN away_promoted THEN 'Away' ELSE 'None' END AS promoted_side,
  home_promoted OR away_promoted AS any_promoted
FROM ({promoted})
