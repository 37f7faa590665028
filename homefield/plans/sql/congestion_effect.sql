WITH p AS (
  SELECT p.delta, r.rest_home, r.rest_away, abs(r.rest_home - r.rest_away) >= 2 AS gap_flag
  FROM ({pts}) p JOIN ({rest}) r USING (league, season_start, match_date, home_team, away_team)
  WHERE r.rest_home IS NOT NULL AND r.rest_away IS NOT NULL
)
SELECT gap_flag, {ci_summary},
  avg(CASE WHEN rest_home <= 3 THEN 1.0 ELSE 0.0 END) AS home_congested_share,
  avg(CASE WHEN rest_away <= 3 THEN 1.0 ELSE 0.0 END) AS away_congested_share
FROM p GROUP BY gap_flag
