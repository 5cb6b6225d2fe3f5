SELECT photo_id, latitude, longitude,
       lat_max - lat_s * (lat_max - lat_min) / 100 AS latitude_back,
       lon_max - lon_s * (lon_max - lon_min) / 100 AS longitude_back
FROM (
  SELECT p.*, b.*,
         CASE WHEN b.lat_max = b.lat_min THEN 0.0 ELSE (b.lat_max - p.latitude) / (b.lat_max - b.lat_min) * 100 END AS lat_s,
         CASE WHEN b.lon_max = b.lon_min THEN 0.0 ELSE (b.lon_max - p.longitude) / (b.lon_max - b.lon_min) * 100 END AS lon_s
  FROM ({points}) p
  CROSS JOIN (SELECT min(latitude) AS lat_min, max(latitude) AS lat_max, min(longitude) AS lon_min, max(longitude) AS lon_max FROM ({points})) b
)
