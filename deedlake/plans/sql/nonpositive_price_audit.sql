SELECT * FROM ${sales} WHERE price <= 0
