WITH a AS (
  SELECT * FROM (
    SELECT p.source_file, p.line_no, c.cluster_id, {geo_distance(p.latitude, p.longitude, c.latitude, c.longitude)} AS d
    FROM ({photos_2d}) p CROSS JOIN (SELECT * FROM hotspot_centres WHERE set_id = 'city16') c
  ) QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY d, cluster_id) = 1
)
SELECT cluster_id, count(*) AS n_photos, sum(d * d) AS sse_m2, avg(d) AS mean_m, max(d) AS max_m FROM a GROUP BY ROLLUP (cluster_id)
