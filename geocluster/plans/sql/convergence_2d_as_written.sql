WITH pairs AS (SELECT * FROM (VALUES ('city16', 'city16_next'), ('city16', 'city16_still')) t(old_set, new_set)),
ranked AS (
  SELECT set_id, latitude, longitude, row_number() OVER (PARTITION BY set_id ORDER BY latitude, longitude) AS pos
  FROM hotspot_centres
),
j AS (
  SELECT p.old_set, p.new_set, {geo_distance(o.latitude, o.longitude, n.latitude, n.longitude)} AS shift
  FROM pairs p
  JOIN ranked o ON o.set_id = p.old_set
  JOIN ranked n ON n.set_id = p.new_set AND n.pos = o.pos
)
SELECT p.old_set, p.new_set,
       CAST((SELECT count(*) FROM hotspot_centres WHERE set_id = p.old_set) AS INTEGER) AS n_old,
       CAST((SELECT count(*) FROM hotspot_centres WHERE set_id = p.new_set) AS INTEGER) AS n_new,
       CAST(count(j.shift) AS INTEGER) AS n_paired,
       max(j.shift) AS max_shift_m,
       coalesce(bool_and(j.shift <= 20), true) AS converged
FROM pairs p LEFT JOIN j ON j.old_set = p.old_set AND j.new_set = p.new_set
GROUP BY p.old_set, p.new_set
