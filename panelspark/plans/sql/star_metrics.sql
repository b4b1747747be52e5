SELECT * FROM star_m
