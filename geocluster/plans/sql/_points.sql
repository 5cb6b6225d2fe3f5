SELECT photo_id, latitude, longitude, taken_at
FROM photo_points
WHERE latitude BETWEEN -90 AND 90 AND latitude <> 0
  AND longitude BETWEEN -180 AND 180 AND longitude <> 0
  AND taken_at IS NOT NULL
