SELECT * FROM ${invalid_values}
