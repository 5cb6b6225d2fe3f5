SELECT * FROM (
  SELECT p.*, c.cluster_id,
         {geo_distance(p.latitude, p.longitude, c.latitude, c.longitude)} AS distance_m,
         (epoch_ms(p.taken_at) - epoch_ms(date_trunc('year', p.taken_at))) / 31622399000 * 100 AS season_s
  FROM ({photos_3d}) p CROSS JOIN (SELECT * FROM hotspot_centres WHERE set_id = 'city16') c
) QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY distance_m, cluster_id) = 1
