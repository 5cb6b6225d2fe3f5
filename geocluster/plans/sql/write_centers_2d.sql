SELECT CAST(row_number() OVER (ORDER BY cluster_id) AS INTEGER) AS line_no, latitude, longitude
FROM hotspot_centres WHERE set_id = 'city16'
