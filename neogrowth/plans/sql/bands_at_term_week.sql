SELECT Paciente_ID, measure, value, band_min, band_max, color FROM bands_long WHERE Semana = 40
