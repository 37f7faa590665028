SELECT match_date, home_team, away_team, attendance, venue FROM ({attendance})
