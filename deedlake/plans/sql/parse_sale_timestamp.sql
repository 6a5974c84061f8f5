SELECT * REPLACE (${sale_time} AS date) FROM ${stripped}
