WITH sd AS ({ppg_pre}),
r AS (
  SELECT league, season_start, match_date, home_team, away_team,
    row_number() OVER (PARTITION BY league, season_start ORDER BY home_ppg_pre DESC, match_date, league, season_start, home_team, away_team) AS r,
    count(*) OVER (PARTITION BY league, season_start) AS n
  FROM sd WHERE home_ppg_pre IS NOT NULL
),
d AS (
  SELECT sd.league, sd.season_start, sd.match_date, sd.home_team, sd.away_team, coalesce(CAST(ceil(10.0 * r.r / r.n) AS DOUBLE), 5.5) AS decile
  FROM sd LEFT JOIN r USING (league, season_start, match_date, home_team, away_team)
),
t AS (SELECT p.delta, p.p_home - p.p_away AS fav, d.decile FROM ({priced}) p JOIN d USING (league, season_start, match_date, home_team, away_team) WHERE p.p_home IS NOT NULL),
e AS (SELECT list_sort(list_distinct(quantile_cont(decile, [0, 0.2, 0.4, 0.6, 0.8, 1]))) AS edges FROM t),
g AS (SELECT t.*, CAST(len(list_filter(edges[2:len(edges) - 1], lambda x: decile > x)) + 1 AS INTEGER) AS "group" FROM t, e WHERE len(edges) >= 2),
fe AS (SELECT "group", list_sort(list_distinct(quantile_cont(fav, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]))) AS edges FROM g GROUP BY "group"),
b AS (SELECT g.*, CAST(len(list_filter(edges[2:len(edges) - 1], lambda x: fav > x)) + 1 AS INTEGER) AS fav_bin FROM g JOIN fe USING ("group") WHERE len(edges) >= 2)
SELECT "group", fav_bin, count(*) AS n, avg(fav) AS mean_fav,
  CASE WHEN count(*) >= 2 THEN avg(delta) END AS mean_delta,
  CASE WHEN count(*) >= 2 THEN avg(delta) - 1.959964 * stddev_samp(delta) / sqrt(count(*)) END AS ci_low,
  CASE WHEN count(*) >= 2 THEN avg(delta) + 1.959964 * stddev_samp(delta) / sqrt(count(*)) END AS ci_high
FROM b GROUP BY "group", fav_bin
