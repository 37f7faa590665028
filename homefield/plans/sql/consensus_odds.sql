WITH c AS (
  SELECT league, season_start, match_date, home_team, away_team,
    list_avg(list_filter([b365h, bwh, iwh, psh, whh, vch, maxh, avgh], lambda x: x > 0)) AS cons_home,
    list_avg(list_filter([b365d, bwd, iwd, psd, whd, vcd, maxd, avgd], lambda x: x > 0)) AS cons_draw,
    list_avg(list_filter([b365a, bwa, iwa, psa, wha, vca, maxa, avga], lambda x: x > 0)) AS cons_away
  FROM {matches} m
)
SELECT *,
  CASE WHEN cons_home > 0 AND cons_draw > 0 AND cons_away > 0 THEN (1 / cons_home) / (1 / cons_home + 1 / cons_draw + 1 / cons_away) END AS p_home,
  CASE WHEN cons_home > 0 AND cons_draw > 0 AND cons_away > 0 THEN (1 / cons_draw) / (1 / cons_home + 1 / cons_draw + 1 / cons_away) END AS p_draw,
  CASE WHEN cons_home > 0 AND cons_draw > 0 AND cons_away > 0 THEN (1 / cons_away) / (1 / cons_home + 1 / cons_draw + 1 / cons_away) END AS p_away
FROM c
