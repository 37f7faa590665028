SELECT m.league, m.season_start, m.match_date, m.home_team, m.away_team, r.round_no, r.after_break
FROM {matches} m JOIN ({rounds}) r USING (league, season_start, match_date)
