WITH c AS (
  SELECT league, season_start, min(regexp_extract(source_file, '^([^/]*)', 1)) AS country, count(*) AS matches,
    min(match_date) AS first_date, max(match_date) AS last_date
  FROM {matches} m GROUP BY league, season_start
)
SELECT c.country, c.league, c.season_start,
  lpad(CAST(c.season_start % 100 AS VARCHAR), 2, '0') || '-' || lpad(CAST((c.season_start + 1) % 100 AS VARCHAR), 2, '0') AS season,
  c.matches, c.first_date, c.last_date,
  EXISTS (SELECT 1 FROM c p WHERE p.league = c.league AND p.season_start = c.season_start - 1) AS has_previous
FROM c
