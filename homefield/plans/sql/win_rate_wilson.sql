WITH c AS (SELECT *, least(greatest(occupancy, 0.0), 1.0) AS occ FROM ({crowd}) WHERE occupancy IS NOT NULL),
e AS (SELECT list_sort(list_distinct(quantile_cont(occ, [0, 1/12, 2/12, 3/12, 4/12, 5/12, 6/12, 7/12, 8/12, 9/12, 10/12, 11/12, 1]))) AS edges FROM c),
b AS (SELECT c.*, edges, CAST(len(list_filter(edges[2:len(edges) - 1], lambda x: occ > x)) + 1 AS INTEGER) AS bin FROM c, e WHERE len(edges) >= 2),
g AS (SELECT bin, any_value(edges[bin]) AS lo, any_value(edges[bin + 1]) AS hi, count(*) AS n, count(*) FILTER (WHERE result = 'H') AS wins FROM b GROUP BY bin)
SELECT bin, lo, hi, (lo + hi) / 2 AS mid, n, wins, wins / n AS rate,
  (wins / n + 1.959964 * 1.959964 / (2 * n) - 1.959964 * sqrt((wins / n) * (1 - wins / n) / n + 1.959964 * 1.959964 / (4 * n * n))) / (1 + 1.959964 * 1.959964 / n) AS wilson_low,
  (wins / n + 1.959964 * 1.959964 / (2 * n) + 1.959964 * sqrt((wins / n) * (1 - wins / n) / n + 1.959964 * 1.959964 / (4 * n * n))) / (1 + 1.959964 * 1.959964 / n) AS wilson_high
FROM g
