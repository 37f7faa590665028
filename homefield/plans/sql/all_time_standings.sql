WITH tr AS ({team_rows}),
s AS (
  SELECT league, team, count(*) AS played, sum(w) AS won, sum(d) AS drawn, sum(l) AS lost,
    sum(gf) AS goals_for, sum(ga) AS goals_against, sum(gf) - sum(ga) AS goal_diff, 3 * sum(w) + sum(d) AS points,
    count(DISTINCT season_start) AS seasons
  FROM tr GROUP BY league, team
)
SELECT league, team,
  CAST(row_number() OVER (PARTITION BY league ORDER BY points DESC, goal_diff DESC, goals_for DESC, team) AS INTEGER) AS position,
  played, won, drawn, lost, goals_for, goals_against, goal_diff, points, round_even(points / played, 3) AS ppg, seasons
FROM s
