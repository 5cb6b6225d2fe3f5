SELECT cluster_id, count(*) AS n_points,
       list({'latitude': latitude, 'longitude': longitude} ORDER BY latitude, longitude) AS members
FROM point_labels GROUP BY cluster_id
