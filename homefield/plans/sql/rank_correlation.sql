WITH p AS (SELECT league AS g, position, diff FROM ({profile}) UNION ALL SELECT NULL, position, diff FROM ({profile})),
r AS (
  SELECT g, rank() OVER (PARTITION BY g ORDER BY position) + (count(*) OVER (PARTITION BY g, position) - 1) / 2.0 AS rp,
    rank() OVER (PARTITION BY g ORDER BY diff) + (count(*) OVER (PARTITION BY g, diff) - 1) / 2.0 AS rd
  FROM p
)
SELECT g AS league, count(*) AS n,
  CASE WHEN stddev_samp(rp) > 0 AND stddev_samp(rd) > 0 THEN covar_samp(rp, rd) / (stddev_samp(rp) * stddev_samp(rd)) END AS rho
FROM r GROUP BY g HAVING g IS NULL OR count(*) >= 20
