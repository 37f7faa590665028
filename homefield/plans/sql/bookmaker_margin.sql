SELECT league, season_start, match_date, home_team, away_team,
  CASE WHEN psch > 0 AND pscd > 0 AND psca > 0 THEN 1 / psch + 1 / pscd + 1 / psca - 1 END AS margin,
  CASE WHEN psch > 0 AND pscd > 0 AND psca > 0 THEN (1 / pscd) / (1 / psch + 1 / pscd + 1 / psca) END AS p_draw_market
FROM {matches} m
