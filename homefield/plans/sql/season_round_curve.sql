WITH p AS (SELECT p.*, r.round_no FROM ({pts}) p JOIN ({rounds}) r USING (league, season_start, match_date)),
per AS (SELECT league, season_start, round_no, avg(delta) AS m FROM p GROUP BY ALL),
c AS (SELECT round_no, count(*) AS groups, avg(m) AS mean_delta FROM per GROUP BY round_no)
SELECT round_no, groups, mean_delta, avg(mean_delta) OVER (ORDER BY round_no RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS smooth FROM c
