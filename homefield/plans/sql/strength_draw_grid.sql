WITH t AS (
  SELECT p.delta, p.p_draw, g.home_ppg_pre - g.away_ppg_pre AS gap
  FROM ({priced}) p JOIN ({ppg_pre}) g USING (league, season_start, match_date, home_team, away_team)
  WHERE p.p_draw IS NOT NULL AND g.home_ppg_pre IS NOT NULL AND g.away_ppg_pre IS NOT NULL
),
e AS (SELECT list_sort(list_distinct(quantile_cont(gap, [0, 1/8, 2/8, 3/8, 4/8, 5/8, 6/8, 7/8, 1]))) AS ge,
             list_sort(list_distinct(quantile_cont(p_draw, [0, 1/8, 2/8, 3/8, 4/8, 5/8, 6/8, 7/8, 1]))) AS de FROM t),
b AS (SELECT t.delta, CAST(len(list_filter(ge[2:len(ge) - 1], lambda x: gap > x)) + 1 AS INTEGER) AS gap_bin,
             CAST(len(list_filter(de[2:len(de) - 1], lambda x: p_draw > x)) + 1 AS INTEGER) AS draw_bin
      FROM t, e WHERE len(ge) >= 2 AND len(de) >= 2)
SELECT gap_bin, draw_bin, count(*) AS n, avg(delta) AS mean_delta FROM b GROUP BY ALL
