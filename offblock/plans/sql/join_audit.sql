-- uses: ingest_flights, build_joined_table
WITH keys AS (
    SELECT 'raw' AS stage, flight_id, origin_airport_id, f::text AS whole FROM flights f
    UNION ALL
    SELECT 'deduplicated', flight_id, origin_airport_id, f::text FROM ingest_flights f
    UNION ALL
    SELECT 'joined', flight_id, origin_airport_id, f::text FROM build_joined_table f
), counts AS (
    SELECT stage, count(*) AS row_count, count(DISTINCT whole) AS distinct_rows,
        count(DISTINCT flight_id) AS distinct_flights, count(DISTINCT origin_airport_id) AS distinct_airports
    FROM keys
    GROUP BY stage
)
SELECT *,
    [row_count, distinct_flights, distinct_airports]
        = (SELECT [distinct_flights, distinct_flights, distinct_airports] FROM counts WHERE stage = 'raw') AS intact
FROM counts
