SELECT * FROM inc
