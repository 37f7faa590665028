WITH t AS ({team_home_ppg}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY league, season_start ORDER BY home_ppg, team) AS INTEGER) AS rank FROM t)
SELECT league, season_start, rank, team, home_games, home_ppg FROM r WHERE rank <= 3
