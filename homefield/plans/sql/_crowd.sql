WITH s AS ({stadia}), att AS ({attendance}),
j AS (
  SELECT p.*, att.attendance, att.venue,
    (SELECT max(capacity) FROM s WHERE s.venue = att.venue AND s.capacity > 0) AS vcap,
    (SELECT capacity FROM s WHERE s.team = p.home_team) AS tcap,
    (SELECT round_even(quantile_cont(a2.attendance, 0.98), 0) FROM att a2 WHERE a2.venue = att.venue) AS ecap
  FROM ({pts}) p JOIN att USING (match_date, home_team, away_team)
),
c AS (
  SELECT *, CASE WHEN vcap IS NOT NULL AND tcap IS NOT NULL AND abs(vcap - tcap) > 0.1 * greatest(vcap, tcap) THEN greatest(vcap, tcap)
                 ELSE CAST(coalesce(vcap, tcap, ecap) AS DOUBLE) END AS cap0
  FROM j
)
SELECT * EXCLUDE (cap0), CAST(CASE WHEN cap0 > 0 THEN cap0 END AS DOUBLE) AS capacity,
  CASE WHEN cap0 > 0 THEN least(greatest(attendance / cap0, 0.0), 1.05) END AS occupancy
FROM c
