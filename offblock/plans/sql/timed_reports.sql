-- uses: assign_timezones, known_zones
-- DuckDB reads a repeated wall time as the later instant, so the previous day's offset is tried first.
WITH placed AS (
    SELECT weather.*, zone, try_cast(date AS timestamp) AS wall
    FROM weather
    JOIN assign_timezones USING (longitude, latitude)
    JOIN known_zones ON zone = timezone
    WHERE source = '7'
        AND regexp_matches(name, '[ \t\n\v\f\r]US$')
        AND regexp_full_match(date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
), converted AS (
    SELECT *,
        timezone('UTC', timezone(zone, wall - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS as_before,
        CASE WHEN timezone(zone, timezone('UTC', as_before)) = wall THEN as_before
            ELSE timezone('UTC', timezone(zone, wall)) END AS date_utc
    FROM placed
    WHERE wall >= '0001-01-01'
)
SELECT * EXCLUDE (zone, wall, as_before), date_trunc('hour', date_utc) AS hour_utc, year(wall)::int AS year
FROM converted
