WITH s AS ({scaled_3d}),
places AS (
  SELECT CAST(row_number() OVER (ORDER BY h, lat_s, lon_s) - 1 AS INTEGER) AS cluster_id, lat_s, lon_s
  FROM (
    SELECT DISTINCT lat_s, lon_s,
           md5('42:' || CAST(round(lat_s * 1e6) AS BIGINT) || ':' || CAST(round(lon_s * 1e6) AS BIGINT)) AS h
    FROM s
  )
  ORDER BY h, lat_s, lon_s LIMIT 16
),
times AS (
  SELECT CAST(row_number() OVER (ORDER BY h, season_s) - 1 AS INTEGER) AS cluster_id, season_s
  FROM (SELECT season_s, md5('42:t:' || source_file || ':' || line_no) AS h FROM s)
  ORDER BY h, season_s LIMIT 16
)
SELECT p.cluster_id, p.lat_s, p.lon_s, t.season_s FROM places p JOIN times t USING (cluster_id)
