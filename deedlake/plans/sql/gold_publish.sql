SELECT * FROM ${gold}
