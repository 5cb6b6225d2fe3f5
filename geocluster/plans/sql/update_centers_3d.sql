WITH a AS (
  SELECT * FROM (
    SELECT p.lat_s, p.lon_s, p.season_s, c.cluster_id, p.source_file, p.line_no,
           sqrt(power(c.lat_s - p.lat_s, 2) + power(c.lon_s - p.lon_s, 2)
                + power(least(abs(c.season_s - p.season_s), 100 - abs(c.season_s - p.season_s)), 2)) AS distance
    FROM ({scaled_3d}) p CROSS JOIN ({season12_scaled}) c
  ) QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY distance, cluster_id) = 1
), m AS (
  SELECT cluster_id, avg(lat_s) AS lat_s, avg(lon_s) AS lon_s, avg(season_s) AS mean_t,
         avg(sin(season_s * pi() / 50)) AS ms, avg(cos(season_s * pi() / 50)) AS mc, count(*) AS n_photos
  FROM a GROUP BY cluster_id
)
SELECT cluster_id, lat_s, lon_s,
       CASE WHEN sqrt(ms * ms + mc * mc) < 1e-9 THEN mean_t ELSE fmod(atan2(ms, mc) * 50 / pi() + 100, 100) END AS season_s,
       n_photos
FROM m
