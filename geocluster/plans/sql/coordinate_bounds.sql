SELECT min(latitude) AS lat_min, max(latitude) AS lat_max, min(longitude) AS lon_min, max(longitude) AS lon_max,
       count(*) AS n_rows
FROM photo_points
WHERE latitude BETWEEN -90 AND 90 AND latitude <> 0 AND longitude BETWEEN -180 AND 180 AND longitude <> 0
  AND taken_at IS NOT NULL
HAVING count(*) > 0
