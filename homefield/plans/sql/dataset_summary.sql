WITH m AS (SELECT * FROM {matches} x),
t AS (SELECT count(DISTINCT team) AS teams FROM (SELECT home_team AS team FROM m UNION ALL SELECT away_team FROM m))
SELECT count(*) AS matches, min(match_date) AS first_date, max(match_date) AS last_date,
  count(DISTINCT league) AS leagues, count(DISTINCT season_start) AS seasons, any_value(t.teams) AS teams,
  avg(CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) AS home_ppg,
  avg(CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) AS away_ppg,
  avg(CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) - avg(CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) AS ppg_gap
FROM m, t
