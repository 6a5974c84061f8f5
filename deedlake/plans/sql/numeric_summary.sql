SELECT * FROM ${number_summaries} WHERE column_name NOT IN ('id', 'date', 'zipcode')
