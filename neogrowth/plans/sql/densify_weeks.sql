SELECT Paciente_ID, Semana, observed FROM weekly_grid
