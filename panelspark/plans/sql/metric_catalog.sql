SELECT * FROM mcat
