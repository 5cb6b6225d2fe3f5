SELECT source_file, line_no, photo_id, latitude, longitude, cluster_id, distance_m
FROM (
  SELECT p.source_file, p.line_no, p.photo_id, p.latitude, p.longitude, c.cluster_id,
         {geo_distance(p.latitude, p.longitude, c.latitude, c.longitude)} AS distance_m
  FROM ({photos_2d}) p CROSS JOIN (SELECT * FROM hotspot_centres WHERE set_id = 'city16') c
)
QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY distance_m, cluster_id) = 1
