SELECT league, season_start, match_date, home_team, away_team, venue, attendance,
  CASE WHEN count(*) OVER (PARTITION BY venue) >= 8 THEN (rank() OVER (PARTITION BY venue ORDER BY attendance)
    + (count(*) OVER (PARTITION BY venue, attendance) - 1) / 2.0) / count(*) OVER (PARTITION BY venue) END AS pct
FROM ({crowd})
