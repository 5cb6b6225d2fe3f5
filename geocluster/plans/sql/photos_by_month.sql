SELECT CAST(month(taken_at) AS INTEGER) AS month, count(*) AS n_photos,
       count(*) FILTER (WHERE month(taken_at) = 2 AND day(taken_at) = 29) AS n_leap_day
FROM photo_points
WHERE latitude BETWEEN -90 AND 90 AND latitude <> 0 AND longitude BETWEEN -180 AND 180 AND longitude <> 0
  AND taken_at IS NOT NULL
GROUP BY 1
