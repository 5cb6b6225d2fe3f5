SELECT * FROM ({points})
