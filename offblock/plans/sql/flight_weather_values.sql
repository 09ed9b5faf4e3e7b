-- uses: build_clean_table, weather_features
-- One row per scheduled flight, side and weather feature, as measured and under both gap fills.
WITH sides AS (
    SELECT flight_id, year, scheduled_departure_utc AS departure, origin_airport_id,
        unnest(['origin', 'dest']) AS side,
        unnest([origin_airport_id, dest_airport_id]) AS airport,
        unnest([origin_weather, dest_weather]) AS numbers
    FROM build_clean_table
    WHERE departure IS NOT NULL
), measured AS (
    SELECT * EXCLUDE (numbers), unnest(numbers) AS value, generate_subscripts(numbers, 1) AS place FROM sides
)
SELECT flight_id, year, side, place, name, marker, value,
    CASE WHEN max(departure) FILTER (value IS NOT NULL) OVER so_far >= departure - INTERVAL 3 HOUR
        THEN last_value(value IGNORE NULLS) OVER so_far END AS from_recent,
    first_value(value IGNORE NULLS) OVER ahead AS from_next_rows
FROM measured JOIN weather_features USING (place)
WINDOW so_far AS (PARTITION BY side, place, airport ORDER BY departure, flight_id),
    ahead AS (
        PARTITION BY side, place, origin_airport_id ORDER BY departure, flight_id
        ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    )
