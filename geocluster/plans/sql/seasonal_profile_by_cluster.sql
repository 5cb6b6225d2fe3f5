WITH counts AS (
  SELECT cluster_id, CAST(month(taken_at) AS INTEGER) AS month, count(*) AS n_photos FROM ({timed_city16}) GROUP BY 1, 2
)
SELECT cluster_id, month, n_photos, n_photos / sum(n_photos) OVER (PARTITION BY cluster_id) AS share FROM counts
