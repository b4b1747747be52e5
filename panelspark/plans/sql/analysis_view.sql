SELECT * FROM view
