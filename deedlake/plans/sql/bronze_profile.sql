SELECT * FROM ${profile}
