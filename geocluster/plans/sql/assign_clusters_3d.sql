SELECT source_file, line_no, photo_id, lat_s, lon_s, season_s, cluster_id, distance
FROM (
  SELECT p.source_file, p.line_no, p.photo_id, p.lat_s, p.lon_s, p.season_s, c.cluster_id,
         sqrt(power(c.lat_s - p.lat_s, 2) + power(c.lon_s - p.lon_s, 2)
              + power(least(abs(c.season_s - p.season_s), 100 - abs(c.season_s - p.season_s)), 2)) AS distance
  FROM ({scaled_3d}) p CROSS JOIN ({season12_scaled}) c
)
QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY distance, cluster_id) = 1
