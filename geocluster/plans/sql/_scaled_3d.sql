SELECT p.*,
       CASE WHEN b.lat_max = b.lat_min THEN 0.0 ELSE (b.lat_max - p.latitude) / (b.lat_max - b.lat_min) * 100 END AS lat_s,
       CASE WHEN b.lon_max = b.lon_min THEN 0.0 ELSE (b.lon_max - p.longitude) / (b.lon_max - b.lon_min) * 100 END AS lon_s,
       (epoch_ms(p.taken_at) - epoch_ms(date_trunc('year', p.taken_at))) / 31622399000 * 100 AS season_s,
       b.lat_min, b.lat_max, b.lon_min, b.lon_max
FROM ({photos_3d}) p
CROSS JOIN (SELECT min(latitude) AS lat_min, max(latitude) AS lat_max, min(longitude) AS lon_min, max(longitude) AS lon_max
            FROM ({photos_3d})) b
