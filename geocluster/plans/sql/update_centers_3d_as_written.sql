WITH a AS (
  SELECT * FROM (
    SELECT p.source_file, p.line_no, p.lat_s, p.lon_s, p.season_s, c.cluster_id, abs(c.lat_s - p.lat_s) AS distance
    FROM ({scaled_3d}) p CROSS JOIN ({season12_scaled}) c
  ) QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY distance, cluster_id) = 1
)
SELECT cluster_id, avg(lat_s) AS lat_s, avg(lon_s) AS lon_s, avg(season_s) AS season_s, count(*) AS n_photos
FROM a GROUP BY cluster_id
