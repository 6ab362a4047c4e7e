SELECT * FROM act
