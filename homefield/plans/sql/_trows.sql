SELECT league, season_start, match_date, home_team, away_team, home_team AS team, 'home' AS side, hp AS pts, home_goals AS gf, away_goals AS ga FROM ({pts}) p1
UNION ALL
SELECT league, season_start, match_date, home_team, away_team, away_team, 'away', ap, away_goals, home_goals FROM ({pts}) p2
