SELECT * FROM ${invalid_values} WHERE column_name = 'price'
