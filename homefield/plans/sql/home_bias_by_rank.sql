WITH p AS (SELECT *, CASE WHEN rank_pct = 0 THEN 1 ELSE CAST(ceil(round(rank_pct * 10, 9)) AS INTEGER) END AS b0 FROM ({profile})),
b AS (SELECT *, (SELECT min(i) FROM range(1, 11) r(i) WHERE (i = 1 AND rank_pct >= 0 AND rank_pct <= 0.1) OR (rank_pct > [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0][i] AND rank_pct <= [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0][i + 1])) AS bin FROM p)
SELECT CAST(bin AS INTEGER) AS bin, count(*) AS n, avg(rank_pct) AS mean_rank_pct, avg(diff) AS mean_diff,
  CASE WHEN count(*) >= 2 THEN avg(diff) - 1.96 * stddev_samp(diff) / sqrt(count(*)) END AS ci_low,
  CASE WHEN count(*) >= 2 THEN avg(diff) + 1.96 * stddev_samp(diff) / sqrt(count(*)) END AS ci_high,
  avg(share) AS mean_share
FROM b WHERE bin IS NOT NULL GROUP BY bin
