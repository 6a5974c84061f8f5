SELECT * EXCLUDE (raw, sold_at, built, renovated, meets) FROM ${checked} WHERE meets.years
