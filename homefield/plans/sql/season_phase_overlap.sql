WITH s AS (SELECT DISTINCT season_start, make_date(season_start, 7, 1) AS s0, make_date(season_start + 1, 6, 30) AS s1 FROM {matches} m),
j AS (
  SELECT s.season_start, p.phase, p.start_date,
    CAST(least(p.end_date, s.s1) - greatest(p.start_date, s.s0) + 1 AS INTEGER) AS overlap_days, CAST(s.s1 - s.s0 + 1 AS DOUBLE) AS days
  FROM s, ({phases}) p
)
SELECT season_start, phase, overlap_days, overlap_days / days AS share,
  sum(overlap_days / days) OVER (PARTITION BY season_start ORDER BY start_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_share
FROM j WHERE overlap_days > 0
