SELECT * FROM (
  SELECT venue, count(*) FILTER (WHERE occupancy <= 0.25) AS n_low, count(*) FILTER (WHERE occupancy > 0.75) AS n_high,
    avg(delta) FILTER (WHERE occupancy <= 0.25) AS mean_low, avg(delta) FILTER (WHERE occupancy > 0.75) AS mean_high,
    avg(delta) FILTER (WHERE occupancy > 0.75) - avg(delta) FILTER (WHERE occupancy <= 0.25) AS diff
  FROM ({crowd}) WHERE occupancy IS NOT NULL GROUP BY venue
) WHERE n_low >= 5 AND n_high >= 5
