WITH p AS (
  SELECT league, season_start, match_date, home_team, away_team,
    row_number() OVER (ORDER BY match_date, league, season_start, home_team, away_team) - 1 AS position,
    count(*) OVER () AS n
  FROM {matches} m
)
SELECT league, season_start, match_date, home_team, away_team, CAST(position AS BIGINT) AS position,
  CASE WHEN n // 6 > 0 AND position >= n - 5 * (n // 6) THEN CAST(floor((position - (n - 6 * (n // 6))) / (n // 6)) AS INTEGER) END AS test_fold
FROM p
