SELECT * FROM ${sales} WHERE sqft_living <= 0 OR sqft_lot <= 0
