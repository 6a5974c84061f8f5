SELECT ${number_format} AS padrao, count(*) AS n FROM ${cells} WHERE column_name = 'price' GROUP BY ALL
