WITH p AS (SELECT *, (3 * p_home + p_draw) - (3 * p_away + p_draw) AS x FROM ({priced}) WHERE p_home IS NOT NULL),
e AS (SELECT list_sort(list_distinct(quantile_cont(x, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges FROM p),
b AS (
  SELECT p.*, CAST(len(list_filter(edges[2:len(edges) - 1], lambda y: x > y)) + 1 AS INTEGER) AS bin, edges
  FROM p, e WHERE len(edges) >= 2
)
SELECT bin, any_value(edges[bin]) AS lo, any_value(edges[bin + 1]) AS hi, count(*) AS n, avg(x) AS mean_x,
  avg(delta) AS mean_delta,
  CASE WHEN count(*) >= 2 THEN avg(delta) - 1.959964 * stddev_samp(delta) / sqrt(count(*)) END AS ci_low,
  CASE WHEN count(*) >= 2 THEN avg(delta) + 1.959964 * stddev_samp(delta) / sqrt(count(*)) END AS ci_high
FROM b GROUP BY bin
