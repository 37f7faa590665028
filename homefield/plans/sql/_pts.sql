SELECT *, CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS hp, CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS ap,
  CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 0 ELSE -3 END AS delta
FROM {matches} m0
