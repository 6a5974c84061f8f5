-- The serving table's columns, with its number of rows and their numbers of distinct values.
WITH gold AS MATERIALIZED ${gold},
names AS (
    SELECT list(column_name ORDER BY place)
        || ['idade_imovel', 'foi_renovado', 'tem_porao', 'classificacao_tamanho_imovel'] AS in_order
    FROM ${sale_columns}
)
SELECT column_name, list_position(in_order, column_name) AS position,
    CASE column_name
        WHEN 'zipcode' THEN 'varchar(20)'
        WHEN 'classificacao_tamanho_imovel' THEN 'varchar(15)'
        ELSE replace(lower(own_type), 'integer', 'int')
    END AS declared_type,
    (SELECT count(*) FROM gold) AS n_rows, n_distinct
FROM (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM gold) ON COLUMNS(*) INTO NAME column_name VALUE n_distinct)
JOIN (UNPIVOT (SELECT typeof(min(COLUMNS(*))) FROM gold) ON COLUMNS(*) INTO NAME column_name VALUE own_type)
    USING (column_name), names
