WITH checked AS (
{checked_lines}
), judged AS (
  SELECT source_file, line_no, value,
         CASE WHEN regexp_full_match(value, '[ ' || chr(9) || ']*') THEN 'empty'
              WHEN n_fields <> 4 THEN 'field_count'
              WHEN NOT coalesce(lat_v BETWEEN -90 AND 90 AND lat_v <> 0, false) THEN 'latitude'
              WHEN NOT coalesce(lon_v BETWEEN -180 AND 180 AND lon_v <> 0, false) THEN 'longitude'
              WHEN taken_at IS NULL THEN 'timestamp'
         END AS reason
  FROM checked
)
SELECT source_file, line_no, value, reason FROM judged WHERE reason IS NOT NULL
