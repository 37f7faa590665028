WITH p AS (SELECT *, (3 * p_home + p_draw) - (3 * p_away + p_draw) AS x_delta FROM ({priced}))
SELECT league, count(x_delta) AS n, avg(x_delta) AS mean_x_delta,
  avg(CASE WHEN x_delta IS NOT NULL THEN delta END) AS mean_delta,
  avg(CASE WHEN x_delta IS NOT NULL THEN delta END) - avg(x_delta) AS gap,
  count(*) AS n_all, avg(delta) AS mean_delta_all
FROM p GROUP BY league
