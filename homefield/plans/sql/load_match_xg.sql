SELECT match_date, league, home_team, away_team, xg_home, xg_away FROM ({xg})
