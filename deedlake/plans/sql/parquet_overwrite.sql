SELECT * FROM ${silver}
