SELECT * FROM ${sales} WHERE yr_renovated > 0 AND yr_renovated < yr_built
