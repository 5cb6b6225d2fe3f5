SELECT CAST(row_number() OVER (ORDER BY h, latitude, longitude) - 1 AS INTEGER) AS cluster_id, latitude, longitude
FROM (
  SELECT DISTINCT latitude, longitude,
         md5('42:' || CAST(round(latitude * 1e6) AS BIGINT) || ':' || CAST(round(longitude * 1e6) AS BIGINT)) AS h
  FROM ({photos_2d})
)
ORDER BY h, latitude, longitude
LIMIT 16
