WITH RECURSIVE mentions AS (
    SELECT DISTINCT
        town,
        regexp_replace(upper(address), ' +', ' ', 'g') AS address_key,
        if(point IS NULL, NULL, trim(location, ' ')) AS spot
    FROM {{_located}}
    WHERE town <> '' AND address <> ''
),
quiet AS (SELECT * FROM mentions QUALIFY count(*) OVER (PARTITION BY town, spot) <= 4),
links AS (
    SELECT town, a.address_key AS member, b.address_key AS neighbour FROM quiet AS a JOIN quiet AS b USING (town, spot)
),
reached AS (
    SELECT town, address_key, address_key AS member FROM mentions
    UNION
    SELECT town, address_key, neighbour FROM reached JOIN links USING (town, member)
)
SELECT town, address_key, min(member) AS group_address, count(*) AS group_size
FROM reached
GROUP BY town, address_key
