SELECT away_team AS team, count(*) AS trips, avg(distance_km) AS mean_km, avg(ap) AS away_ppg FROM ({travel}) GROUP BY away_team
