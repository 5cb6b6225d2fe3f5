WITH points AS (
  SELECT * FROM photo_points
  WHERE latitude BETWEEN -90 AND 90 AND latitude <> 0 AND longitude BETWEEN -180 AND 180 AND longitude <> 0
    AND taken_at IS NOT NULL
), groups AS (
  SELECT latitude, longitude, count(*) AS n_photos, count(DISTINCT photo_id) AS n_ids FROM points GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY n_photos DESC, latitude, longitude) AS INTEGER) AS rank,
       latitude, longitude, n_photos, n_ids
FROM groups
ORDER BY n_photos DESC, latitude, longitude
LIMIT 20
