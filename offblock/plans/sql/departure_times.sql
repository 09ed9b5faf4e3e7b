-- uses: ingest_flights, coded_airports, assign_timezones, known_zones
-- DuckDB reads a repeated wall time as the later instant, so the previous day's offset is tried first.
WITH placed AS (
    SELECT flight_id, timezone, zone,
        CASE WHEN year IS NOT NULL AND crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
            THEN fl_date::timestamp + to_minutes(crs_dep_time // 100 * 60 + crs_dep_time % 100) END AS wall
    FROM ingest_flights
    LEFT JOIN coded_airports ON iata_code = origin
    LEFT JOIN assign_timezones ON longitude = longitude_deg AND latitude = latitude_deg
    LEFT JOIN known_zones ON zone = timezone
), converted AS (
    SELECT *,
        timezone('UTC', timezone(zone, wall - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS as_before,
        CASE WHEN timezone(zone, timezone('UTC', as_before)) = wall THEN as_before
            ELSE timezone('UTC', timezone(zone, wall)) END AS scheduled_departure_utc
    FROM placed
)
SELECT flight_id, timezone, wall AS local_timestamp, scheduled_departure_utc,
    date_trunc('hour', scheduled_departure_utc) AS hour_utc,
    hour_utc - INTERVAL 1 HOUR AS origin_hour_utc,
    hour_utc + INTERVAL 2 HOUR AS dest_hour_utc
FROM converted
