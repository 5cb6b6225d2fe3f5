SELECT cluster_id, count(*) AS n_points FROM point_labels GROUP BY cluster_id
