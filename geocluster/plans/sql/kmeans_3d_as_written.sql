WITH a AS (
  SELECT * FROM (
    SELECT p.*, c.cluster_id, abs(c.lat_s - p.lat_s) AS distance
    FROM ({scaled_3d}) p CROSS JOIN ({season12_scaled}) c
  ) QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY distance, cluster_id) = 1
), m AS (
  SELECT cluster_id, avg(lat_s) AS lat_s, avg(lon_s) AS lon_s, avg(season_s) AS season_s, count(*) AS n_photos,
         any_value(lat_min) AS lat_min, any_value(lat_max) AS lat_max, any_value(lon_min) AS lon_min, any_value(lon_max) AS lon_max
  FROM a GROUP BY cluster_id
)
SELECT cluster_id,
       lat_max - lat_s * (lat_max - lat_min) / 100 AS latitude,
       lon_max - lon_s * (lon_max - lon_min) / 100 AS longitude,
       season_s,
       strftime(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(floor(CAST(trunc(season_s / 100 * 31622399000) AS BIGINT) / 1000) AS BIGINT)),
                '%-d %B %H:%M:%S') AS label,
       n_photos
FROM m
