SELECT league, season_start, match_date, home_team, away_team, attendance, venue, capacity, occupancy FROM ({crowd})
