WITH pairs AS (SELECT * FROM (VALUES ('city16', 'city16_next'), ('city16', 'city16_still')) t(old_set, new_set)),
j AS (
  SELECT p.old_set, p.new_set, o.cluster_id AS o_id, n.cluster_id AS n_id,
         {geo_distance(o.latitude, o.longitude, n.latitude, n.longitude)} AS shift
  FROM pairs p
  JOIN (SELECT * FROM hotspot_centres) o ON o.set_id = p.old_set
  FULL OUTER JOIN (SELECT * FROM hotspot_centres) n ON n.set_id = p.new_set AND n.cluster_id = o.cluster_id
)
SELECT p.old_set, p.new_set,
       CAST((SELECT count(*) FROM hotspot_centres WHERE set_id = p.old_set) AS INTEGER) AS n_old,
       CAST((SELECT count(*) FROM hotspot_centres WHERE set_id = p.new_set) AS INTEGER) AS n_new,
       CAST(count(j.o_id) FILTER (WHERE j.n_id IS NOT NULL) AS INTEGER) AS n_paired,
       max(j.shift) AS max_shift_m,
       count(j.o_id) FILTER (WHERE j.n_id IS NOT NULL) = (SELECT count(*) FROM hotspot_centres WHERE set_id = p.old_set)
         AND coalesce(bool_and(j.shift <= 20), true) AS converged
FROM pairs p LEFT JOIN j ON j.old_set = p.old_set AND j.new_set = p.new_set
GROUP BY p.old_set, p.new_set
