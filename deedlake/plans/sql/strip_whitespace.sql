SELECT * FROM ${stripped}
