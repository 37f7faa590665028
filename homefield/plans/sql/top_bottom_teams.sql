WITH t AS (SELECT * FROM ({team_home_ppg}) WHERE home_games >= 10),
b AS (SELECT 'best' AS kind, CAST(row_number() OVER (ORDER BY home_ppg DESC, season_start, league, team) AS INTEGER) AS rank, * FROM t),
w AS (SELECT 'worst' AS kind, CAST(row_number() OVER (ORDER BY home_ppg ASC, season_start, league, team) AS INTEGER) AS rank, * FROM t)
SELECT kind, rank, league, season_start, team, home_games, home_ppg FROM b WHERE rank <= 5
UNION ALL
SELECT kind, rank, league, season_start, team, home_games, home_ppg FROM w WHERE rank <= 5
