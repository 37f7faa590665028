WITH p AS (SELECT p_home AS p, CASE WHEN result = 'H' THEN 1 ELSE 0 END AS y FROM ({priced}) WHERE p_home IS NOT NULL),
r AS (SELECT *, rank() OVER (ORDER BY p) AS lo_rank, count(*) OVER (PARTITION BY p) AS ties FROM p),
s AS (
  SELECT count(*) AS n, sum(y) AS n1, avg((p - y) * (p - y)) AS brier,
    -avg(y * ln(least(greatest(p, 1e-12), 1 - 1e-12)) + (1 - y) * ln(1 - least(greatest(p, 1e-12), 1 - 1e-12))) AS log_loss,
    sum(CASE WHEN y = 1 THEN lo_rank + (ties - 1) / 2.0 END) AS r1
  FROM r
)
SELECT n, brier, log_loss,
  CASE WHEN n1 > 0 AND n - n1 > 0 THEN (r1 - n1 * (n1 + 1) / 2.0) / (n1 * (n - n1)) END AS auc
FROM s
