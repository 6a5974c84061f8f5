SELECT * FROM ${sales} WHERE yr_built > year(date)
