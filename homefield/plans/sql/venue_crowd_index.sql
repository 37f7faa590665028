WITH c AS ({crowd}),
q AS (SELECT venue, quantile_cont(attendance, 0.25) AS q1, quantile_cont(attendance, 0.5) AS med, quantile_cont(attendance, 0.75) AS q3 FROM c GROUP BY venue)
SELECT league, season_start, match_date, home_team, away_team, venue, attendance,
  CASE WHEN q3 <> q1 THEN (attendance - med) / (q3 - q1) END AS "index"
FROM c JOIN q USING (venue)
