-- Shared by the cleaning references: every line after its file's first, split
-- after trailing commas are removed, with fields 2-4 trimmed of spaces and tabs.
SELECT source_file, line_no, value, ingested_at,
       f[1] AS photo_id,
       len(f) AS n_fields,
       CASE WHEN regexp_full_match(trim(f[2], ' ' || chr(9)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(f[2], ' ' || chr(9)) AS DOUBLE) END AS lat_v,
       CASE WHEN regexp_full_match(trim(f[3], ' ' || chr(9)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(f[3], ' ' || chr(9)) AS DOUBLE) END AS lon_v,
       CASE WHEN regexp_full_match(trim(f[4], ' ' || chr(9)), '[0-9]{4}:[0-9]{2}:[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(trim(f[4], ' ' || chr(9)), '%Y:%m:%d %H:%M:%S') END AS taken_at
FROM (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM photo_lines WHERE line_no <> 1)
