WITH p AS ({priced})
SELECT league, season_start, match_date, home_team, away_team, p_home, p_draw, p_away,
  3 * p_home + p_draw AS xp_home, 3 * p_away + p_draw AS xp_away, (3 * p_home + p_draw) - (3 * p_away + p_draw) AS x_delta
FROM p
