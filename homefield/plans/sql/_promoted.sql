WITH t AS (SELECT DISTINCT league, season_start, team FROM ({trows})),
s AS (SELECT DISTINCT league, season_start FROM {matches} m1)
SELECT m.league, m.season_start, m.match_date, m.home_team, m.away_team, m.delta,
  h.team IS NULL AS home_promoted, a.team IS NULL AS away_promoted
FROM ({pts}) m
JOIN s ON s.league = m.league AND s.season_start = m.season_start - 1
LEFT JOIN t h ON h.league = m.league AND h.season_start = m.season_start - 1 AND h.team = m.home_team
LEFT JOIN t a ON a.league = m.league AND a.season_start = m.season_start - 1 AND a.team = m.away_team
