SELECT * FROM ({stadia})
