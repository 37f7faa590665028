SELECT p.*, ph.phase, ph.phase_order FROM ({pts}) p LEFT JOIN ({phases}) ph ON p.match_date BETWEEN ph.start_date AND ph.end_date
