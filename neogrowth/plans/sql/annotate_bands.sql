SELECT Paciente_ID, Semana, measure, standard, value, color, band_min, band_max FROM bands_long
