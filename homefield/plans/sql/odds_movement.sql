WITH p AS (
  SELECT league, season_start, match_date, home_team, away_team,
    CASE WHEN psh > 0 AND psd > 0 AND psa > 0 THEN (1 / psh) / (1 / psh + 1 / psd + 1 / psa) END AS p_home_open,
    CASE WHEN psch > 0 AND pscd > 0 AND psca > 0 THEN (1 / psch) / (1 / psch + 1 / pscd + 1 / psca) END AS p_home_close
  FROM {matches} m
)
SELECT *, p_home_close - p_home_open AS p_move FROM p
