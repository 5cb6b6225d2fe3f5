SELECT photo_id, latitude, longitude, taken_at, cluster_id, distance_m
FROM (
  SELECT p.*, c.cluster_id,
         {geo_distance(p.latitude, p.longitude, c.latitude, c.longitude)} AS distance_m
  FROM (SELECT *, row_number() OVER () AS pid FROM ({points})) p
  CROSS JOIN (SELECT * FROM hotspot_centres WHERE set_id = 'city16') c
)
QUALIFY row_number() OVER (PARTITION BY pid ORDER BY distance_m, cluster_id) = 1
