SELECT * FROM ${changes}
