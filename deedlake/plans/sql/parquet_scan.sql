SELECT * FROM ${sales}
