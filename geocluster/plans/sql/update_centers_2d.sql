SELECT cluster_id, avg(latitude) AS latitude, avg(longitude) AS longitude, count(*) AS n_points
FROM point_labels GROUP BY cluster_id
