SELECT * FROM ({phases})
