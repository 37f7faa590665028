SELECT * FROM ({profile})
