SELECT source_file, line_no, photo_id, latitude, longitude, taken_at FROM ({photos_3d})
