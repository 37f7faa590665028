WITH c AS (SELECT season_start, league, count(*) AS matches FROM {matches} m GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY season_start ORDER BY matches DESC, league) AS INTEGER) AS rank FROM c)
SELECT season_start, rank, league, matches FROM r WHERE rank <= 5
