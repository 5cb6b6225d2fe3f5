SELECT c.cluster_id,
       CASE WHEN b.lat_max = b.lat_min THEN 0.0 ELSE (b.lat_max - c.latitude) / (b.lat_max - b.lat_min) * 100 END AS lat_s,
       CASE WHEN b.lon_max = b.lon_min THEN 0.0 ELSE (b.lon_max - c.longitude) / (b.lon_max - b.lon_min) * 100 END AS lon_s,
       c.season_s
FROM (SELECT * FROM hotspot_centres WHERE set_id = 'season12') c
CROSS JOIN (SELECT min(latitude) AS lat_min, max(latitude) AS lat_max, min(longitude) AS lon_min, max(longitude) AS lon_max
            FROM ({photos_3d})) b
