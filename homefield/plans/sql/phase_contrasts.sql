WITH t AS (SELECT * FROM ({tagged}) WHERE phase IS NOT NULL),
g AS (SELECT phase, count(*) AS n, avg(delta) AS mu, var_samp(delta) AS v FROM t GROUP BY phase),
w AS (SELECT unnest(['ClosedDoors_A', 'ClosedDoors_B', 'Capped_Crowds', 'Full_Return']) AS phase),
c AS (
  SELECT w.phase, 'Baseline' AS baseline, coalesce(a.n, 0) AS n_a, coalesce(b.n, 0) AS n_b,
    CASE WHEN coalesce(a.n, 0) >= 5 AND coalesce(b.n, 0) >= 5 THEN a.mu - b.mu END AS mean_diff,
    CASE WHEN coalesce(a.n, 0) >= 5 AND coalesce(b.n, 0) >= 5 THEN (a.mu - b.mu) / sqrt(a.v / a.n + b.v / b.n) END AS t_stat
  FROM w LEFT JOIN g a ON a.phase = w.phase LEFT JOIN g b ON b.phase = 'Baseline'
),
e AS (SELECT *, abs(t_stat) / sqrt(2) AS x, 1.0 / (1.0 + 0.5 * abs(t_stat) / sqrt(2)) AS tt FROM c),
pv AS (
  -- erfc(|t| / sqrt 2) by the Chebyshev fit of Numerical Recipes (relative error below 1.2e-7)
  SELECT *, tt * exp(-x * x - 1.26551223 + tt * (1.00002368 + tt * (0.37409196 + tt * (0.09678418 +
         tt * (-0.18628806 + tt * (0.27886807 + tt * (-1.13520398 + tt * (1.48851587 +
         tt * (-0.82215223 + tt * 0.17087277))))))))) AS p_two
  FROM e
),
h AS (
  SELECT phase, max(least(1.0, (m - i) * p_two)) OVER (ORDER BY p_two, phase ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_holm
  FROM (SELECT phase, p_two, row_number() OVER (ORDER BY p_two, phase) - 1 AS i, count(*) OVER () AS m FROM pv WHERE p_two IS NOT NULL)
)
SELECT pv.phase, baseline, n_a, n_b, mean_diff, t_stat, p_two, h.p_holm FROM pv LEFT JOIN h USING (phase)
