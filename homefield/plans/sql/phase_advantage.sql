WITH t AS (SELECT * FROM ({tagged}) WHERE phase IS NOT NULL),
g AS (
  SELECT league, phase, phase_order, count(*) AS n, avg(hp) AS home_ppg, avg(ap) AS away_ppg, avg(delta) AS mu, stddev_samp(delta) AS s FROM t GROUP BY ALL
  UNION ALL
  SELECT NULL, phase, phase_order, count(*), avg(hp), avg(ap), avg(delta), stddev_samp(delta) FROM t GROUP BY phase, phase_order
)
SELECT league, phase, phase_order, n, home_ppg, away_ppg, CASE WHEN n >= 2 THEN mu END AS delta_ppg,
  CASE WHEN n >= 2 THEN mu - 1.959964 * s / sqrt(n) END AS ci_low, CASE WHEN n >= 2 THEN mu + 1.959964 * s / sqrt(n) END AS ci_high
FROM g
