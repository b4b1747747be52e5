SELECT * FROM attrs
