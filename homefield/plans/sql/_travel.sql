SELECT p.*, 2 * 6371.0 * asin(sqrt(pow(sin((radians(h.lat) - radians(a.lat)) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(h.lat)) * pow(sin((radians(h.lon) - radians(a.lon)) / 2), 2))) AS distance_km
FROM ({pts}) p JOIN ({stadia}) h ON h.team = p.home_team JOIN ({stadia}) a ON a.team = p.away_team
