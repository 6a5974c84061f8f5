SELECT DISTINCT floors FROM ${stripped}
