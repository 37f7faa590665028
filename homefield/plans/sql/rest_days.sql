SELECT league, season_start, match_date, home_team, away_team, rest_home, rest_away, rest_home - rest_away AS rest_diff,
  rest_home_any, rest_away_any, coalesce(rest_home_any, 0) - coalesce(rest_away_any, 0) AS rest_diff_any
FROM ({rest})
