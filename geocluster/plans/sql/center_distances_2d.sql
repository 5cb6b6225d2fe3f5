SELECT p.source_file, p.line_no, c.cluster_id, {geo_distance(p.latitude, p.longitude, c.latitude, c.longitude)} AS distance_m
FROM ({photos_2d}) p CROSS JOIN (SELECT * FROM hotspot_centres WHERE set_id = 'region4') c
