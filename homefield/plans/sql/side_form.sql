WITH p AS ({pts}),
f AS (
  SELECT league, season_start, match_date, home_team, away_team,
    avg(hp) OVER (PARTITION BY home_team ORDER BY match_date, league, season_start, home_team, away_team ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS home_form,
    avg(ap) OVER (PARTITION BY away_team ORDER BY match_date, league, season_start, home_team, away_team ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS away_form
  FROM p
)
SELECT *, round(home_form - away_form, 12) AS form_diff FROM f
