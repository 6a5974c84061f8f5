SELECT 'before' AS stage, id, floors, sqft_basement FROM ${sales} WHERE floors <> floor(floors) AND sqft_basement <= 0
