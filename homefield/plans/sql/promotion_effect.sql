WITH p AS (SELECT *, CASE WHEN home_promoted THEN 'Home' WHEN away_promoted THEN 'Away' ELSE 'None' END AS side FROM ({promoted}))
SELECT 'any_promoted' AS grouping, CASE WHEN home_promoted OR away_promoted THEN 'true' ELSE 'false' END AS value, {ci_summary} FROM p GROUP BY 2
UNION ALL
SELECT 'promoted_side', side, {ci_summary} FROM p GROUP BY 2
