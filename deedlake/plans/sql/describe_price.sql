SELECT * FROM ${number_summaries} WHERE column_name = 'price'
