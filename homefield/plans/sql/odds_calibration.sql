WITH p AS (SELECT * FROM ({priced}) WHERE p_home IS NOT NULL),
e AS (SELECT list_sort(list_distinct(quantile_cont(p_home, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges FROM p),
b AS (
  SELECT p.*, CAST(len(list_filter(edges[2:len(edges) - 1], lambda x: p_home > x)) + 1 AS INTEGER) AS bin, edges
  FROM p, e WHERE len(edges) >= 2
)
SELECT bin, any_value(edges[bin]) AS lo, any_value(edges[bin + 1]) AS hi, count(*) AS n, avg(p_home) AS mean_p,
  avg(CASE WHEN result = 'H' THEN 1.0 ELSE 0.0 END) AS win_rate
FROM b GROUP BY bin
