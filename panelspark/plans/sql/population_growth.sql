SELECT * FROM pop_growth
