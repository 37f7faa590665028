SELECT league, season_start, match_date, home_team, away_team, xg_home, xg_away, p_home_win, p_draw, p_away_win,
  3 * p_home_win + p_draw AS xpts_home, 3 * p_away_win + p_draw AS xpts_away,
  (3 * p_home_win + p_draw) - (3 * p_away_win + p_draw) AS xpts_diff
FROM ({xpts})
