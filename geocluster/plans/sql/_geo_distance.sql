6371000 * sqrt(power((radians({lon2}) - radians({lon1})) * cos((radians({lat1}) + radians({lat2})) / 2), 2) + power(radians({lat2}) - radians({lat1}), 2))
