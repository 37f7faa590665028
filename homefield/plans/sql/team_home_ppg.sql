WITH t AS ({team_home_ppg})
SELECT *, avg(home_ppg) OVER (PARTITION BY league, season_start) AS league_mean_home_ppg FROM t
