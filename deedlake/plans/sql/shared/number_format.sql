-- How the text column `value` marks its decimals.
CASE WHEN regexp_full_match(value, '\d+(\.\d+)?') THEN 'ponto'
    WHEN regexp_full_match(value, '\d+,\d+') THEN 'virgula' ELSE 'invalido' END
