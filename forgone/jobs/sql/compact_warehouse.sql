-- After restatements, the rows and the money of every stored table.
SELECT * FROM build_warehouse
