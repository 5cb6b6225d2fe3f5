WITH checked AS (
{checked_lines}
), flags AS (
  SELECT source_file,
         n_fields IN (3, 4) AND coalesce(lat_v BETWEEN -90 AND 90 AND lat_v <> 0, false)
             AND coalesce(lon_v BETWEEN -180 AND 180 AND lon_v <> 0, false) AS kept_2d,
         n_fields = 4 AND coalesce(lat_v BETWEEN -90 AND 90 AND lat_v <> 0, false)
             AND coalesce(lon_v BETWEEN -180 AND 180 AND lon_v <> 0, false) AND taken_at IS NOT NULL AS kept_3d
  FROM checked
), totals AS (
  SELECT source_file, count(*) AS n_lines, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
  FROM photo_lines GROUP BY source_file
), kept AS (
  SELECT source_file, count(*) FILTER (WHERE kept_2d) AS n_kept_2d, count(*) FILTER (WHERE kept_3d) AS n_kept_3d
  FROM flags GROUP BY source_file
)
SELECT t.source_file, t.n_lines, coalesce(k.n_kept_2d, 0) AS n_kept_2d, coalesce(k.n_kept_3d, 0) AS n_kept_3d,
       t.n_lines - 1 - coalesce(k.n_kept_3d, 0) AS n_rejected_3d, t.first_ingested_at, t.last_ingested_at
FROM totals t LEFT JOIN kept k USING (source_file)
