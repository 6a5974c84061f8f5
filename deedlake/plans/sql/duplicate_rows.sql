SELECT * FROM ${duplicates}
