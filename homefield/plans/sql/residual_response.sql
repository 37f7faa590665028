WITH p AS (SELECT * FROM ({priced}) WHERE p_home IS NOT NULL),
c AS (SELECT regr_intercept(delta, p_home) AS a, regr_slope(delta, p_home) AS b FROM p),
f AS (
  SELECT league, season_start, match_date, home_team, away_team,
    round(avg(hp) OVER (PARTITION BY home_team ORDER BY match_date, league, season_start, home_team, away_team ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
    - avg(ap) OVER (PARTITION BY away_team ORDER BY match_date, league, season_start, home_team, away_team ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 12) AS form_diff
  FROM ({pts})
),
t AS (SELECT f.form_diff, p.delta - c.a - c.b * p.p_home AS resid FROM p JOIN f USING (league, season_start, match_date, home_team, away_team), c WHERE f.form_diff IS NOT NULL),
e AS (SELECT list_sort(list_distinct(quantile_cont(form_diff, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]))) AS edges FROM t),
b AS (SELECT t.*, edges, CAST(len(list_filter(edges[2:len(edges) - 1], lambda x: form_diff > x)) + 1 AS INTEGER) AS bin FROM t, e WHERE len(edges) >= 2)
SELECT bin, any_value(edges[bin]) AS lo, any_value(edges[bin + 1]) AS hi, count(*) AS n, avg(form_diff) AS mean_form, avg(resid) AS mean_resid
FROM b GROUP BY bin
