-- The shape of the text column `value`.
regexp_replace(regexp_replace(value, '\d', '9', 'g'), '[A-Za-z]', 'A', 'g')
