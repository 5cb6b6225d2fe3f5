WITH o AS (SELECT * FROM hotspot_centres WHERE set_id = 'city16'),
     n AS (SELECT * FROM hotspot_centres WHERE set_id = 'city16_next'),
     j AS (
  SELECT coalesce(o.cluster_id, n.cluster_id) AS cluster_id,
         CASE WHEN o.cluster_id IS NOT NULL AND n.cluster_id IS NOT NULL THEN 'both'
              WHEN o.cluster_id IS NOT NULL THEN 'old_only' ELSE 'new_only' END AS status,
         6371000 * sqrt(power((radians(n.longitude) - radians(o.longitude)) * cos((radians(o.latitude) + radians(n.latitude)) / 2), 2)
                        + power(radians(n.latitude) - radians(o.latitude), 2)) AS shift_m
  FROM o FULL OUTER JOIN n ON o.cluster_id = n.cluster_id
)
SELECT cluster_id, status, shift_m, shift_m <= 20 AS within_tol FROM j
