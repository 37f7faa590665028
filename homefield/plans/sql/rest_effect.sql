WITH p AS (
  SELECT p.season_start, p.delta, CAST(least(greatest(r.rest_home - r.rest_away, -7), 7) AS INTEGER) AS rest_diff
  FROM ({pts}) p JOIN ({rest}) r USING (league, season_start, match_date, home_team, away_team)
  WHERE r.rest_home IS NOT NULL AND r.rest_away IS NOT NULL
),
per AS (SELECT season_start, rest_diff, avg(delta) AS m FROM p GROUP BY ALL)
SELECT rest_diff, count(*) AS seasons, avg(m) AS mean_delta FROM per GROUP BY rest_diff
