SELECT *, home_ppg_pre - away_ppg_pre AS ppg_gap FROM ({ppg_pre})
