WITH c AS (SELECT * FROM ({crowd}) WHERE occupancy IS NOT NULL),
e AS (SELECT venue, list_sort(list_distinct(quantile_cont(occupancy, [0, 1 / 3, 2 / 3, 1]))) AS edges FROM c GROUP BY venue),
b AS (SELECT c.*, e.edges, CAST(len(list_filter(edges[2:len(edges) - 1], lambda x: c.occupancy > x)) + 1 AS INTEGER) AS bin FROM c JOIN e USING (venue) WHERE len(edges) >= 2)
SELECT venue, bin, any_value(edges[bin]) AS lo, any_value(edges[bin + 1]) AS hi, count(*) AS n, avg(delta) AS mean_delta FROM b GROUP BY venue, bin
