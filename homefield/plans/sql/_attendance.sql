SELECT match_date, home_team, away_team, max(attendance) AS attendance, arg_min(venue, (-attendance, venue)) AS venue
FROM (
  SELECT a.match_date, a.attendance, {venue:a.venue} AS venue,
    nullif(coalesce(h.canonical, {norm:a.home}), '') AS home_team, nullif(coalesce(w.canonical, {norm:a.away}), '') AS away_team
  FROM attendance a LEFT JOIN ({team_alias}) h ON h.k = {norm:a.home} LEFT JOIN ({team_alias}) w ON w.k = {norm:a.away}
  WHERE NOT starts_with(regexp_extract(a.source_file, '([^/]*)$', 1), 'player_data')
    AND a.match_date IS NOT NULL AND a.home IS NOT NULL AND a.away IS NOT NULL AND a.attendance IS NOT NULL AND a.venue IS NOT NULL
) WHERE home_team IS NOT NULL AND away_team IS NOT NULL
GROUP BY match_date, home_team, away_team
