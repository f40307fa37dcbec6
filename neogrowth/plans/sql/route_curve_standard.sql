SELECT Paciente_ID, Semana, AC_EG_Dias, standard, sex FROM routed
