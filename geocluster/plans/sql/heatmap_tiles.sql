SELECT CAST(z AS INTEGER) AS zoom,
       CAST(greatest(0, least(2 ^ z - 1, floor((longitude + 180) / 360 * 2 ^ z))) AS INTEGER) AS x,
       CAST(greatest(0, least(2 ^ z - 1, floor((1 - ln(tan(a) + 1 / cos(a)) / pi()) / 2 * 2 ^ z))) AS INTEGER) AS y,
       count(*) AS n_photos,
       count(DISTINCT (latitude, longitude)) AS n_locations
FROM (SELECT latitude, longitude, radians(greatest(-86, least(86, latitude))) AS a FROM ({photos_2d})), range(15) AS levels(z)
GROUP BY ALL
