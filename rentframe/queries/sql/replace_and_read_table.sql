SELECT * FROM rent_quartiles
