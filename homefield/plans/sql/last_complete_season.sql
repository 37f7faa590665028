WITH m AS (SELECT * FROM {matches} x),
d AS (SELECT max(match_date) AS d FROM m),
e AS (SELECT CASE WHEN make_date(year(d), 6, 30) < d THEN make_date(year(d), 6, 30) ELSE make_date(year(d) - 1, 6, 30) END AS e FROM d)
SELECT league, season_start, match_date, home_team, away_team, home_goals, away_goals, result
FROM m, e WHERE match_date BETWEEN CAST(e - INTERVAL 1 YEAR + INTERVAL 1 DAY AS DATE) AND e
