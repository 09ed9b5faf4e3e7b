-- uses: marked_flights, flight_weather_values, aircraft_history_24h
WITH filled AS (
    SELECT flight_id, list(coalesce(from_recent, marker) ORDER BY side DESC, place) AS numbers
    FROM flight_weather_values
    GROUP BY flight_id
)
SELECT
    marked_flights.* REPLACE (
        coalesce(dep_delay, -9999) AS dep_delay,
        numbers[:21] AS origin_weather,
        numbers[22:] AS dest_weather
    ),
    coalesce(COLUMNS('.*_last1d$'), -1) AS "\0"
FROM marked_flights JOIN filled USING (flight_id) JOIN aircraft_history_24h USING (flight_id)
