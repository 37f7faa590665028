SELECT league, season_start, match_date, home_team, away_team, xg_home, xg_away, result,
  list_sum(list_transform(range(0, 11), lambda i: exp(-xg_home) * pow(xg_home, i) / factorial(CAST(i AS INTEGER))
        * list_sum(list_transform(range(0, 11), lambda j: CASE WHEN j < i THEN exp(-xg_away) * pow(xg_away, j) / factorial(CAST(j AS INTEGER)) ELSE 0 END)))) AS p_home_win,
  list_sum(list_transform(range(0, 11), lambda i: exp(-xg_home) * pow(xg_home, i) / factorial(CAST(i AS INTEGER)) * exp(-xg_away) * pow(xg_away, i) / factorial(CAST(i AS INTEGER)))) AS p_draw,
  list_sum(list_transform(range(0, 11), lambda j: exp(-xg_away) * pow(xg_away, j) / factorial(CAST(j AS INTEGER))
        * list_sum(list_transform(range(0, 11), lambda i: CASE WHEN i < j THEN exp(-xg_home) * pow(xg_home, i) / factorial(CAST(i AS INTEGER)) ELSE 0 END)))) AS p_away_win
FROM {matches} m JOIN (SELECT match_date, home_team, away_team, xg_home, xg_away FROM ({xg})) x USING (match_date, home_team, away_team)
