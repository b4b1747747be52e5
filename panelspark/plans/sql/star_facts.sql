SELECT * FROM star_f
