WITH p AS ({priced})
SELECT league, season_start, match_date, home_team, away_team, p_home - p_away AS fav,
  CASE WHEN p_home IS NOT NULL AND p_away IS NOT NULL THEN ln(least(greatest(p_home, 0.000001), 0.999999) / least(greatest(p_away, 0.000001), 0.999999)) END AS logit_home
FROM p
