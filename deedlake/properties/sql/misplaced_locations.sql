WITH located AS (SELECT * FROM {{_located}} WHERE trim(location, ' ') <> ''),
centre AS (SELECT town, median(point.lon) AS lon, median(point.lat) AS lat FROM located WHERE town <> '' GROUP BY town)
SELECT
    serial_number,
    town,
    location,
    if(point IS NULL, 'malformed', 'far') AS problem,
    2 * 6371 * asin(sqrt(
        sin(radians(point.lat - centre.lat) / 2) ^ 2
        + cos(radians(centre.lat)) * cos(radians(point.lat)) * sin(radians(point.lon - centre.lon) / 2) ^ 2
    )) AS distance_km
FROM located
LEFT JOIN centre USING (town)
WHERE point IS NULL OR distance_km > 25
