WITH t AS (
  SELECT league, season_start, team,
    (home_points + away_points) / (home_games + away_games) AS total_ppg,
    CASE WHEN home_games > 0 THEN home_points / home_games END AS home_ppg,
    CASE WHEN away_games > 0 THEN away_points / away_games END AS away_ppg
  FROM ({side_totals})
), r AS (
  SELECT *,
    row_number() OVER (PARTITION BY league, season_start ORDER BY total_ppg DESC NULLS LAST, team) AS t_hi,
    row_number() OVER (PARTITION BY league, season_start ORDER BY total_ppg ASC NULLS LAST, team) AS t_lo,
    row_number() OVER (PARTITION BY league, season_start ORDER BY home_ppg DESC NULLS LAST, team) AS h_hi,
    row_number() OVER (PARTITION BY league, season_start ORDER BY home_ppg ASC NULLS LAST, team) AS h_lo,
    row_number() OVER (PARTITION BY league, season_start ORDER BY away_ppg DESC NULLS LAST, team) AS a_hi,
    row_number() OVER (PARTITION BY league, season_start ORDER BY away_ppg ASC NULLS LAST, team) AS a_lo
  FROM t
)
SELECT league, season_start, team, total_ppg, home_ppg, away_ppg FROM r
WHERE (total_ppg IS NOT NULL AND (t_hi <= 3 OR t_lo <= 3))
   OR (home_ppg IS NOT NULL AND (h_hi <= 1 OR h_lo <= 1))
   OR (away_ppg IS NOT NULL AND (a_hi <= 1 OR a_lo <= 1))
