SELECT * FROM units
