SELECT league, season_start, match_date, home_team AS team, 'home' AS side, home_goals AS gf, away_goals AS ga,
  CAST(result = 'H' AS INTEGER) AS w, CAST(result = 'D' AS INTEGER) AS d, CAST(result = 'A' AS INTEGER) AS l,
  CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS pts
FROM {matches} m1
UNION ALL
SELECT league, season_start, match_date, away_team, 'away', away_goals, home_goals,
  CAST(result = 'A' AS INTEGER), CAST(result = 'D' AS INTEGER), CAST(result = 'H' AS INTEGER),
  CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END
FROM {matches} m2
