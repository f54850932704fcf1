-- Silver rows with `point`: a struct of lon and lat if the location is a real place, else null.
SELECT * EXCLUDE (lon, lat), if(abs(lon) <= 180 AND abs(lat) <= 90 AND (lon <> 0 OR lat <> 0), {'lon': lon, 'lat': lat}, NULL) AS point
FROM (
    SELECT
        *,
        regexp_extract(location, '^ *POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\) *$', ['x', 'y']) AS pair,
        try_cast(pair['x'] AS DOUBLE) AS lon,
        try_cast(pair['y'] AS DOUBLE) AS lat
    FROM {{_silver}}
)
