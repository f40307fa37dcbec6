SELECT * FROM sheet
