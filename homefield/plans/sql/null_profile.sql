WITH c AS (SELECT count(*) AS __rows, count(COLUMNS(*)) FROM match_results),
u AS (UNPIVOT c ON COLUMNS(* EXCLUDE (__rows)) INTO NAME column_name VALUE filled)
SELECT column_name, __rows - filled AS nulls, (__rows - filled) / __rows AS null_rate FROM u WHERE filled > 0
