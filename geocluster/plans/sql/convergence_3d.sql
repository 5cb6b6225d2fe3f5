WITH old AS ({season12_scaled}),
new AS ({update_centers_3d}),
j AS (
  SELECT o.cluster_id AS o_id, n.cluster_id AS n_id,
         sqrt(power(n.lat_s - o.lat_s, 2) + power(n.lon_s - o.lon_s, 2)
              + power(least(abs(n.season_s - o.season_s), 100 - abs(n.season_s - o.season_s)), 2)) AS shift
  FROM old o FULL OUTER JOIN new n ON o.cluster_id = n.cluster_id
)
SELECT CAST(count(o_id) AS INTEGER) AS n_old, CAST(count(n_id) AS INTEGER) AS n_new,
       CAST(count(*) FILTER (WHERE o_id IS NOT NULL AND n_id IS NOT NULL) AS INTEGER) AS n_paired,
       max(shift) AS max_shift,
       count(*) FILTER (WHERE o_id IS NOT NULL AND n_id IS NOT NULL) = count(o_id) AND coalesce(bool_and(shift <= 1.0), true) AS converged
FROM j
