SELECT * REPLACE (replace(regexp_replace(floors, '[^\d.,]', '', 'g'), ',', '.') AS floors) FROM ${stripped}
