SELECT source_file, line_no, photo_id, latitude, longitude, TIMESTAMP '2000-01-01 00:00:00' AS taken_at
FROM ({photos_2d})
