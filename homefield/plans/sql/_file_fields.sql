nullif(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^([^ _.]*)', 1), '') AS league,
    CASE WHEN regexp_extract(source_file, '/(\d{4})-\d{4}/[^/]*$', 1) <> ''
           THEN CAST(regexp_extract(source_file, '/(\d{4})-\d{4}/[^/]*$', 1) AS INTEGER)
         WHEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '_(\d{2})-\d{2}\.[^.]*$', 1) <> ''
           THEN CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '_(\d{2})-\d{2}\.[^.]*$', 1) AS INTEGER)
                + CASE WHEN CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '_(\d{2})-\d{2}\.[^.]*$', 1) AS INTEGER) >= 90 THEN 1900 ELSE 2000 END
    END AS season_start
