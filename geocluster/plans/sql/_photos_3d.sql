SELECT source_file, line_no, photo_id, lat_v AS latitude, lon_v AS longitude, taken_at
FROM ({checked_lines})
WHERE n_fields = 4
  AND lat_v BETWEEN -90 AND 90 AND lat_v <> 0
  AND lon_v BETWEEN -180 AND 180 AND lon_v <> 0
  AND taken_at IS NOT NULL
