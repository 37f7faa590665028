WITH p AS (
  SELECT *, least(home_team, away_team) AS a, greatest(home_team, away_team) AS b,
    CASE WHEN home_team = least(home_team, away_team) THEN hp ELSE ap END AS pa,
    CASE WHEN home_team = least(home_team, away_team) THEN ap ELSE hp END AS pb
  FROM ({pts})
)
SELECT league, season_start, match_date, home_team, away_team,
  CASE WHEN home_team = a THEN avg(pa) OVER w ELSE avg(pb) OVER w END AS h2h_points,
  CAST(count(*) OVER w AS INTEGER) AS meetings
FROM p WINDOW w AS (PARTITION BY a, b ORDER BY match_date, league, season_start, home_team, away_team ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
