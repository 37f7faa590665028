WITH t AS ({trows}),
roster AS (SELECT DISTINCT league, season_start, team FROM t),
dates AS (SELECT DISTINCT league, season_start, match_date FROM t),
grid AS (
  SELECT r.league, r.season_start, r.team, d.match_date,
    coalesce(sum(t.pts), 0) AS pts, coalesce(sum(t.gf - t.ga), 0) AS gd, coalesce(sum(t.gf), 0) AS gf
  FROM roster r JOIN dates d USING (league, season_start)
  LEFT JOIN t ON t.league = r.league AND t.season_start = r.season_start AND t.team = r.team AND t.match_date < d.match_date
  GROUP BY ALL
),
pos AS (
  SELECT *, row_number() OVER (PARTITION BY league, season_start, match_date ORDER BY pts DESC, gd DESC, gf DESC, team) AS pos FROM grid
)
SELECT m.league, m.season_start, m.match_date, m.home_team, m.away_team,
  CAST(h.pos AS INTEGER) AS home_pos, CAST(a.pos AS INTEGER) AS away_pos, CAST(a.pos - h.pos AS INTEGER) AS rank_diff
FROM {matches} m
JOIN pos h ON h.league = m.league AND h.season_start = m.season_start AND h.match_date = m.match_date AND h.team = m.home_team
JOIN pos a ON a.league = m.league AND a.season_start = m.season_start AND a.match_date = m.match_date AND a.team = m.away_team
