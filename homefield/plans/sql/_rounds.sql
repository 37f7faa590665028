SELECT league, season_start, match_date, round_no, coalesce(first_value(gap) OVER (PARTITION BY league, season_start, round_no ORDER BY match_date) >= 10, false) AS after_break
FROM (
  SELECT *, CAST(sum(CASE WHEN gap IS NULL OR gap > 2 THEN 1 ELSE 0 END) OVER (PARTITION BY league, season_start ORDER BY match_date) AS INTEGER) AS round_no
  FROM (
    SELECT *, CAST(match_date - lag(match_date) OVER (PARTITION BY league, season_start ORDER BY match_date) AS INTEGER) AS gap
    FROM (SELECT DISTINCT league, season_start, match_date FROM {matches} m)
  )
)
