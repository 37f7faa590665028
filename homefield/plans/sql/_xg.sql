SELECT match_date, home_team, away_team, max({'xg_home': xg1, 'xg_away': xg2, 'league': league}).league AS league, max({'xg_home': xg1, 'xg_away': xg2, 'league': league}).xg_home AS xg_home, max({'xg_home': xg1, 'xg_away': xg2, 'league': league}).xg_away AS xg_away
FROM (
  SELECT x.match_date, a.canonical AS league, x.xg1, x.xg2,
    coalesce(t1.canonical, nullif({norm:x.team1}, '')) AS home_team,
    coalesce(t2.canonical, nullif({norm:x.team2}, '')) AS away_team
  FROM match_xg x
  JOIN (SELECT lower(trim(raw)) AS k, min(trim(canonical)) AS canonical FROM name_aliases WHERE kind = 'league' GROUP BY 1) a
    ON a.k = lower(trim(x.league))
  LEFT JOIN (SELECT {norm:raw} AS k, min({norm:canonical}) AS canonical FROM name_aliases WHERE kind = 'team' GROUP BY 1) t1 ON t1.k = {norm:x.team1}
  LEFT JOIN (SELECT {norm:raw} AS k, min({norm:canonical}) AS canonical FROM name_aliases WHERE kind = 'team' GROUP BY 1) t2 ON t2.k = {norm:x.team2}
  WHERE x.xg1 IS NOT NULL AND x.xg2 IS NOT NULL
) GROUP BY match_date, home_team, away_team
