SELECT trim(phase) AS phase,
  CAST(list_position(['Baseline', 'Suspension', 'ClosedDoors_A', 'ClosedDoors_B', 'Capped_Crowds', 'Full_Return'], trim(phase)) AS INTEGER) AS phase_order,
  CAST(try_strptime(trim(start_text), '%d.%m.%Y') AS DATE) AS start_date, CAST(try_strptime(trim(end_text), '%d.%m.%Y') AS DATE) AS end_date,
  regexp_replace(description, '^[\s"]+|[\s"]+$', '', 'g') AS description
FROM phases
WHERE list_position(['Baseline', 'Suspension', 'ClosedDoors_A', 'ClosedDoors_B', 'Capped_Crowds', 'Full_Return'], trim(phase)) IS NOT NULL
  AND regexp_matches(trim(start_text), '^\d{2}\.\d{2}\.\d{4}$') AND regexp_matches(trim(end_text), '^\d{2}\.\d{2}\.\d{4}$')
  AND try_strptime(trim(start_text), '%d.%m.%Y') IS NOT NULL AND try_strptime(trim(end_text), '%d.%m.%Y') IS NOT NULL
  AND try_strptime(trim(start_text), '%d.%m.%Y') <= try_strptime(trim(end_text), '%d.%m.%Y')
