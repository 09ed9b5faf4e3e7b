WITH positions AS (
    SELECT longitude, latitude FROM weather
    UNION
    SELECT longitude_deg, latitude_deg FROM airports
), points AS (
    SELECT *, try_cast(longitude AS double) AS x, try_cast(latitude AS double) AS y
    FROM positions
    WHERE regexp_full_match(COLUMNS(*), ' *[+-]?(\d+\.?\d*|\.\d+) *')
), rings AS (
    SELECT zone, [corner FOR corner IN ring IF isfinite(corner.lon) AND isfinite(corner.lat)] AS corners
    FROM zones
), edges AS (
    SELECT zone, unnest(corners) AS a, unnest(corners[2:] || corners[:1]) AS b FROM rings
), holders AS (
    SELECT longitude, latitude, zone
    FROM points JOIN edges
        ON (a.lat > y) <> (b.lat > y) AND x < a.lon + (y - a.lat) * (b.lon - a.lon) / (b.lat - a.lat)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT longitude, latitude, min(zone) AS timezone
FROM positions LEFT JOIN holders USING (longitude, latitude)
GROUP BY ALL
