WITH c AS (
  SELECT season_start, count(*) AS matches,
  count(div) AS div,
  count(date_text) AS date_text,
  count(time_text) AS time_text,
  count(raw_home_team) AS home_team,
  count(raw_away_team) AS away_team,
  count(fthg) AS fthg,
  count(ftag) AS ftag,
  count(ftr) AS ftr,
  count(hthg) AS hthg,
  count(htag) AS htag,
  count(htr) AS htr,
  count(referee) AS referee,
  count(h_shots) AS h_shots,
  count(a_shots) AS a_shots,
  count(h_target) AS h_target,
  count(a_target) AS a_target,
  count(h_fouls) AS h_fouls,
  count(a_fouls) AS a_fouls,
  count(h_corners) AS h_corners,
  count(a_corners) AS a_corners,
  count(h_yellow) AS h_yellow,
  count(a_yellow) AS a_yellow,
  count(h_red) AS h_red,
  count(a_red) AS a_red,
  count(b365h) AS b365h,
  count(b365d) AS b365d,
  count(b365a) AS b365a,
  count(bwh) AS bwh,
  count(bwd) AS bwd,
  count(bwa) AS bwa,
  count(iwh) AS iwh,
  count(iwd) AS iwd,
  count(iwa) AS iwa,
  count(psh) AS psh,
  count(psd) AS psd,
  count(psa) AS psa,
  count(whh) AS whh,
  count(whd) AS whd,
  count(wha) AS wha,
  count(vch) AS vch,
  count(vcd) AS vcd,
  count(vca) AS vca,
  count(maxh) AS maxh,
  count(maxd) AS maxd,
  count(maxa) AS maxa,
  count(avgh) AS avgh,
  count(avgd) AS avgd,
  count(avga) AS avga,
  count(b365ch) AS b365ch,
  count(b365cd) AS b365cd,
  count(b365ca) AS b365ca,
  count(psch) AS psch,
  count(pscd) AS pscd,
  count(psca) AS psca,
  count(whch) AS whch,
  count(whcd) AS whcd,
  count(whca) AS whca,
  count(maxch) AS maxch,
  count(maxcd) AS maxcd,
  count(maxca) AS maxca,
  count(avgch) AS avgch,
  count(avgcd) AS avgcd,
  count(avgca) AS avgca,
  count(ahh) AS ahh,
  count(b365ahh) AS b365ahh,
  count(b365aha) AS b365aha,
  count(b365_over25) AS b365_over25,
  count(b365_under25) AS b365_under25
  FROM {matches} m GROUP BY season_start
),
u AS (UNPIVOT c ON COLUMNS(* EXCLUDE (season_start, matches)) INTO NAME column_name VALUE filled)
SELECT season_start, column_name, matches, filled / matches AS coverage FROM u
