WITH p AS ({ppg_pre}),
r AS (
  SELECT league, season_start, match_date, home_team, away_team,
    row_number() OVER (PARTITION BY league, season_start ORDER BY home_ppg_pre DESC, match_date, league, season_start, home_team, away_team) AS r,
    count(*) OVER (PARTITION BY league, season_start) AS n
  FROM p WHERE home_ppg_pre IS NOT NULL
)
SELECT p.league, p.season_start, p.match_date, p.home_team, p.away_team, coalesce(CAST(ceil(10.0 * r.r / r.n) AS DOUBLE), 5.5) AS decile
FROM p LEFT JOIN r USING (league, season_start, match_date, home_team, away_team)
