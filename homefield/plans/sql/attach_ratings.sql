WITH r AS ({ratings})
SELECT m.league, m.season_start, m.match_date, m.home_team, m.away_team, h.spi AS spi_home, a.spi AS spi_away, h.spi - a.spi AS spi_diff
FROM {matches} m LEFT JOIN r h ON h.team = m.home_team LEFT JOIN r a ON a.team = m.away_team
