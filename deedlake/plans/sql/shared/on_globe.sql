-- Whether a sale has valid coordinates.
isfinite(lat + long) AND lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180
