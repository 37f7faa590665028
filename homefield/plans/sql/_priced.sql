SELECT *,
  CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END - CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS delta,
  CASE WHEN psch > 0 AND pscd > 0 AND psca > 0 THEN (1 / psch) / (1 / psch + 1 / pscd + 1 / psca) END AS p_home,
  CASE WHEN psch > 0 AND pscd > 0 AND psca > 0 THEN (1 / pscd) / (1 / psch + 1 / pscd + 1 / psca) END AS p_draw,
  CASE WHEN psch > 0 AND pscd > 0 AND psca > 0 THEN (1 / psca) / (1 / psch + 1 / pscd + 1 / psca) END AS p_away
FROM {matches} m
