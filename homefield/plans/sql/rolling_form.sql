WITH t AS ({trows}),
f AS (
  SELECT *, CASE WHEN count(*) OVER w >= 2 THEN avg(pts) OVER w END AS form
  FROM t WINDOW w AS (PARTITION BY league, season_start, team ORDER BY match_date, league, season_start, home_team, away_team ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
g AS (
  SELECT league, season_start, match_date, home_team, away_team,
    max(CASE WHEN side = 'home' THEN form END) AS home_form, max(CASE WHEN side = 'away' THEN form END) AS away_form
  FROM f GROUP BY ALL
)
SELECT *, round(home_form - away_form, 12) AS form_diff FROM g
