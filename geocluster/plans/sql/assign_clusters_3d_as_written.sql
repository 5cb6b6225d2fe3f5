SELECT source_file, line_no, cluster_id, distance
FROM (
  SELECT p.source_file, p.line_no, c.cluster_id, abs(c.lat_s - p.lat_s) AS distance
  FROM ({scaled_3d}) p CROSS JOIN ({season12_scaled}) c
)
QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY distance, cluster_id) = 1
