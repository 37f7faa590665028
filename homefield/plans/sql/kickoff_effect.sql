WITH p AS (SELECT delta, TRY_CAST(nullif(regexp_extract(kickoff, '^\s*(\d+):', 1), '') AS INTEGER) AS h FROM ({pts}))
SELECT CASE WHEN h <= 16 THEN 'early' ELSE 'late' END AS slot, {ci_summary} FROM p WHERE h IS NOT NULL GROUP BY 1
