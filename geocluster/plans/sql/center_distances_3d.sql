SELECT p.source_file, p.line_no, c.cluster_id,
       sqrt(power(c.lat_s - p.lat_s, 2) + power(c.lon_s - p.lon_s, 2)
            + power(least(abs(c.season_s - p.season_s), 100 - abs(c.season_s - p.season_s)), 2)) AS distance
FROM ({scaled_3d}) p CROSS JOIN ({season12_scaled}) c
