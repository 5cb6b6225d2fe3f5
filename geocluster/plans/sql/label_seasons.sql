SELECT set_id, cluster_id, season_s,
       strftime(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(floor(season_s / 100 * 31622399000 / 1000 + 0.5) AS BIGINT)),
                '%-d %B %H:%M:%S') AS label
FROM hotspot_centres WHERE season_s IS NOT NULL
