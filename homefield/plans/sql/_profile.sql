WITH t AS ({side_totals}),
hap AS (SELECT league, season_start, team, CASE WHEN home_games > 0 THEN home_points / home_games END AS h,
               CASE WHEN away_games > 0 THEN away_points / away_games END AS a FROM t),
tr AS ({team_rows}),
s AS (SELECT league, season_start, team, 3 * sum(w) + sum(d) AS points, sum(gf) - sum(ga) AS goal_diff, sum(gf) AS goals_for FROM tr GROUP BY ALL),
pos AS (SELECT league, season_start, team,
          CAST(row_number() OVER (PARTITION BY league, season_start ORDER BY points DESC, goal_diff DESC, goals_for DESC, team) AS INTEGER) AS position,
          count(*) OVER (PARTITION BY league, season_start) AS teams FROM s),
j AS (
  SELECT league, season_start, team, h AS home_ppg, a AS away_ppg, h - a AS diff,
    CASE WHEN h + a <> 0 THEN h / (h + a) END AS share, CASE WHEN h + a <> 0 THEN (h - a) / (h + a) END AS rel,
    position, teams, (position - 1) / greatest(teams - 1, 1) AS rank_pct
  FROM hap JOIN pos USING (league, season_start, team) WHERE h IS NOT NULL AND a IS NOT NULL
),
e AS (SELECT list_sort(list_distinct(quantile_cont(rank_pct, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]))) AS edges FROM j)
SELECT j.*, CASE WHEN len(edges) >= 2 THEN CAST(len(list_filter(edges[2:len(edges) - 1], lambda x: rank_pct > x)) + 1 AS INTEGER) END AS rank_decile
FROM j, e
