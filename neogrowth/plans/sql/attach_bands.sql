SELECT * FROM weekly_bands
