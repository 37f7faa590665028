WITH tr AS ({team_rows}),
s AS (
  SELECT league, season_start, team, 3 * sum(w) + sum(d) AS points, sum(gf) - sum(ga) AS goal_diff, sum(gf) AS goals_for
  FROM tr GROUP BY league, season_start, team
),
pos AS (SELECT league, season_start, team,
  CAST(row_number() OVER (PARTITION BY league, season_start ORDER BY points DESC, goal_diff DESC, goals_for DESC, team) AS INTEGER) AS position FROM s),
j AS (SELECT p.*, h.home_ppg, CASE WHEN p.position > 2 THEN 'outside' ELSE 'top' END AS zone
      FROM pos p JOIN ({team_home_ppg}) h USING (league, season_start, team)),
r AS (SELECT *, row_number() OVER (PARTITION BY league, season_start, zone
        ORDER BY CASE WHEN zone = 'outside' THEN -home_ppg ELSE home_ppg END, position) AS rn FROM j)
SELECT league, season_start, zone, team, position, home_ppg FROM r WHERE rn = 1
