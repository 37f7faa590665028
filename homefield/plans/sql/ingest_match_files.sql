SELECT league, season_start, match_date, home_team, away_team, kickoff, home_goals, away_goals, result, source_file, loaded_at
FROM {matches} m
