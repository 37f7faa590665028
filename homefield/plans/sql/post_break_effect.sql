WITH p AS (SELECT p.*, r.after_break FROM ({pts}) p JOIN ({rounds}) r USING (league, season_start, match_date))
SELECT after_break, {ci_summary} FROM p GROUP BY after_break
