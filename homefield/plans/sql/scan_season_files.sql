SELECT * FROM (
  SELECT source_file, {file_fields}, count(*) AS lines FROM match_results GROUP BY source_file
) WHERE season_start >= 2018
