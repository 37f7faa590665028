SELECT DISTINCT * FROM (
  SELECT match_date, league, home_team, away_team, delta FROM ({pts}) p
  UNION ALL
  SELECT a.match_date, nullif(regexp_extract(a.source_file, 'attendance/([^/]+)/', 1), '') AS league,
    nullif(coalesce(h.canonical, {norm:a.home}), ''), nullif(coalesce(w.canonical, {norm:a.away}), ''),
    CASE WHEN score_x > score_y THEN 3 WHEN score_x = score_y THEN 0 ELSE -3 END
  FROM attendance a LEFT JOIN ({team_alias}) h ON h.k = {norm:a.home} LEFT JOIN ({team_alias}) w ON w.k = {norm:a.away}
  WHERE NOT starts_with(regexp_extract(a.source_file, '([^/]*)$', 1), 'player_data') AND score_x IS NOT NULL AND score_y IS NOT NULL
) WHERE match_date IS NOT NULL AND league IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AND delta IS NOT NULL
