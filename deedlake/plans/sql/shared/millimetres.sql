-- The great-circle distance between the rows `own` and `other`.
round(2 * 6371000000 * asin(least(1, sqrt(
    sin(radians(other.lat - own.lat) / 2) ^ 2
    + cos(radians(own.lat)) * cos(radians(other.lat)) * sin(radians(other.long - own.long) / 2) ^ 2
))))
