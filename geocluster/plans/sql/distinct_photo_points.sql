SELECT photo_id, latitude, longitude, taken_at, count(*) AS n_copies FROM ({points}) GROUP BY ALL
