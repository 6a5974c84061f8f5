-- The repaired sales with the first rule that each fails.
SELECT * EXCLUDE (meets), CASE
    WHEN meets.incomplete IS NOT TRUE THEN 'incomplete'
    WHEN meets.numeric_text IS NOT TRUE THEN 'numeric_text'
    WHEN meets.price IS NOT TRUE THEN 'price'
    WHEN meets.date_shape IS NOT TRUE THEN 'date_shape'
    WHEN meets.waterfront IS NOT TRUE THEN 'waterfront'
    WHEN meets.view IS NOT TRUE THEN 'view'
    WHEN meets.longitude IS NOT TRUE THEN 'longitude'
    WHEN meets.id IS NOT TRUE THEN 'id'
    WHEN meets.areas IS NOT TRUE THEN 'areas'
    WHEN meets.calendar IS NOT TRUE THEN 'calendar'
    WHEN meets.casts IS NOT TRUE THEN 'cast'
    WHEN meets.years IS NOT TRUE THEN 'years'
END AS rule
FROM ${checked}
