SELECT team, r.league AS league, r.spi AS spi, r."off" AS "off", r."def" AS "def"
FROM (SELECT team, max_by({'league': trim(league), 'spi': spi, 'off': "off", 'def': "def"}, rating_line) AS r
      FROM (SELECT r.*, nullif(coalesce(a.canonical, {norm:r.name}), '') AS team FROM team_ratings r LEFT JOIN ({team_alias}) a ON a.k = {norm:r.name})
      WHERE team IS NOT NULL GROUP BY team)
