SELECT league, season_start, match_date, home_team, away_team, distance_km FROM ({travel})
