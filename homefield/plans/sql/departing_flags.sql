WITH h AS (SELECT DISTINCT league, season_start, home_team AS team FROM {matches} m1),
s AS (SELECT DISTINCT league, season_start FROM {matches} m2)
SELECT m.league, m.season_start, m.match_date, m.home_team, m.away_team,
  CASE WHEN s.league IS NOT NULL THEN nh.team IS NULL END AS home_departs,
  CASE WHEN s.league IS NOT NULL THEN na.team IS NULL END AS away_departs
FROM {matches} m
LEFT JOIN s ON s.league = m.league AND s.season_start = m.season_start + 1
LEFT JOIN h nh ON nh.league = m.league AND nh.season_start = m.season_start + 1 AND nh.team = m.home_team
LEFT JOIN h na ON na.league = m.league AND na.season_start = m.season_start + 1 AND na.team = m.away_team
