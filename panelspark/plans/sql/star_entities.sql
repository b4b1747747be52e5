SELECT * FROM star_e
