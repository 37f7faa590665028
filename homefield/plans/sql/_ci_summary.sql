count(*) AS n,
  CASE WHEN count(*) >= 2 THEN avg(delta) END AS mean_delta,
  CASE WHEN count(*) >= 2 THEN avg(delta) - 1.959964 * stddev_samp(delta) / sqrt(count(*)) END AS ci_low,
  CASE WHEN count(*) >= 2 THEN avg(delta) + 1.959964 * stddev_samp(delta) / sqrt(count(*)) END AS ci_high
