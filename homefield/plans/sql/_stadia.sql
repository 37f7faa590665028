WITH r AS (
  SELECT nullif(coalesce(a.canonical, {norm:s.team}), '') AS team, {venue:s.stadium} AS venue,
    CASE WHEN capacity > 0 THEN capacity END AS capacity, lat, lon
  FROM stadiums s LEFT JOIN ({team_alias}) a ON a.k = {norm:s.team}
),
vc AS (SELECT venue, max(capacity) AS venue_capacity FROM r WHERE team IS NOT NULL GROUP BY venue),
b AS (
  SELECT *, row_number() OVER (PARTITION BY team ORDER BY capacity DESC NULLS LAST, venue) AS rn, max(capacity) OVER (PARTITION BY team) AS team_cap
  FROM r WHERE team IS NOT NULL
)
SELECT b.team, b.venue, b.team_cap AS capacity, vc.venue_capacity, b.lat, b.lon FROM b LEFT JOIN vc USING (venue) WHERE rn = 1
