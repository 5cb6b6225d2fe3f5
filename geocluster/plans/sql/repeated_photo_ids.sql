SELECT photo_id, count(*) AS n_rows, count(DISTINCT (latitude, longitude)) AS n_locations, count(DISTINCT taken_at) AS n_times
FROM ({photos_3d}) GROUP BY photo_id HAVING count(*) > 1
