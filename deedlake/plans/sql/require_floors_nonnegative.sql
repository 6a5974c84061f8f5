SELECT * FROM ${stripped} WHERE regexp_full_match(floors, ${double_form}) AND TRY_CAST(floors AS DOUBLE) >= 0
