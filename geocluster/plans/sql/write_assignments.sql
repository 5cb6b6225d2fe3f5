SELECT cluster_id, latitude, longitude FROM ({assign_clusters_2d})
