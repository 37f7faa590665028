WITH p AS ({profile})
SELECT rank_decile, league, count(*) AS n, avg(home_ppg) AS mean_home_ppg, avg(away_ppg) AS mean_away_ppg, avg(diff) AS mean_diff FROM p GROUP BY ALL
UNION ALL
SELECT rank_decile, NULL, count(*), avg(home_ppg), avg(away_ppg), avg(diff) FROM p GROUP BY rank_decile
