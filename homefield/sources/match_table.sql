-- The match table in plain SQL (DuckDB dialect): latest valid line per match key.
-- norm(x): NFC plus compatibility spaces folded (equal to NFKC on the feeds' text),
-- lower case, apostrophe marks unified, other characters deleted, spaces collapsed.
WITH lines AS (
  SELECT *,
    coalesce(nullif(trim(div), ''), nullif(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^([^ _.]*)', 1), '')) AS league,
    CASE WHEN regexp_extract(source_file, '/(\d{4})-\d{4}/[^/]*$', 1) <> ''
           THEN CAST(regexp_extract(source_file, '/(\d{4})-\d{4}/[^/]*$', 1) AS INTEGER)
         WHEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '_(\d{2})-\d{2}\.[^.]*$', 1) <> ''
           THEN CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '_(\d{2})-\d{2}\.[^.]*$', 1) AS INTEGER)
                + CASE WHEN CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '_(\d{2})-\d{2}\.[^.]*$', 1) AS INTEGER) >= 90 THEN 1900 ELSE 2000 END
    END AS season_start,
    CASE WHEN regexp_matches(trim(date_text), '^\d{2}/\d{2}/\d{4}$')
           THEN CAST(try_strptime(trim(date_text), '%d/%m/%Y') AS DATE)
         WHEN regexp_matches(trim(date_text), '^\d{2}/\d{2}/\d{2}$')
           THEN CAST(try_strptime(substr(trim(date_text), 1, 6)
                 || CAST(CAST(substr(trim(date_text), 7, 2) AS INTEGER) + CASE WHEN CAST(substr(trim(date_text), 7, 2) AS INTEGER) >= 90 THEN 1900 ELSE 2000 END AS VARCHAR),
                 '%d/%m/%Y') AS DATE)
    END AS match_date,
    upper(trim(ftr)) AS result_code
  FROM match_results
),
aliases AS (
  SELECT {norm:raw} AS name_key, min({norm:canonical}) AS canonical
  FROM name_aliases WHERE kind = 'team' GROUP BY 1
),
named AS (
  SELECT l.*,
    nullif(coalesce(ah.canonical, {norm:l.home_team}), '') AS home_name,
    nullif(coalesce(aa.canonical, {norm:l.away_team}), '') AS away_name
  FROM lines l
  LEFT JOIN aliases ah ON ah.name_key = {norm:l.home_team}
  LEFT JOIN aliases aa ON aa.name_key = {norm:l.away_team}
),
valid AS (
  SELECT * FROM named
  WHERE match_date IS NOT NULL AND home_name IS NOT NULL AND away_name IS NOT NULL
    AND fthg IS NOT NULL AND ftag IS NOT NULL AND fthg >= 0 AND ftag >= 0
    AND result_code IN ('H', 'D', 'A') AND season_start IS NOT NULL AND league IS NOT NULL
)
SELECT league, season_start, match_date, home_name AS home_team, away_name AS away_team,
       trim(time_text) AS kickoff, fthg AS home_goals, ftag AS away_goals, result_code AS result,
       source_file, loaded_at, line_no,
       div, date_text, time_text, home_team AS raw_home_team, away_team AS raw_away_team,
       fthg, ftag, ftr, hthg, htag, htr, referee,
       h_shots, a_shots, h_target, a_target, h_fouls, a_fouls, h_corners, a_corners, h_yellow, a_yellow, h_red, a_red,
       b365h, b365d, b365a, bwh, bwd, bwa, iwh, iwd, iwa, psh, psd, psa, whh, whd, wha, vch, vcd, vca,
       maxh, maxd, maxa, avgh, avgd, avga, b365ch, b365cd, b365ca, psch, pscd, psca, whch, whcd, whca,
       maxch, maxcd, maxca, avgch, avgcd, avgca, ahh, b365ahh, b365aha, b365_over25, b365_under25
FROM valid
QUALIFY row_number() OVER (PARTITION BY league, season_start, match_date, home_name, away_name
                           ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
