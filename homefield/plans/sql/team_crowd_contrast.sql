WITH c AS (SELECT * FROM ({crowd}) WHERE occupancy IS NOT NULL),
r AS (SELECT home_team AS team, hp AS pts, occupancy FROM c UNION ALL SELECT away_team, ap, occupancy FROM c)
SELECT * FROM (
  SELECT team, count(*) FILTER (WHERE occupancy <= 0.25) AS n_low, count(*) FILTER (WHERE occupancy > 0.75) AS n_high,
    avg(pts) FILTER (WHERE occupancy <= 0.25) AS ppg_low, avg(pts) FILTER (WHERE occupancy > 0.75) AS ppg_high,
    avg(pts) FILTER (WHERE occupancy > 0.75) - avg(pts) FILTER (WHERE occupancy <= 0.25) AS gap
  FROM r GROUP BY team
) WHERE n_low >= 5 AND n_high >= 5
