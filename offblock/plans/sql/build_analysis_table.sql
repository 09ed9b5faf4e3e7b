-- uses: marked_flights, flight_weather_values, aircraft_history_months
WITH filled AS (
    SELECT flight_id, list(coalesce(from_next_rows, marker) ORDER BY side DESC, place) AS numbers
    FROM flight_weather_values
    GROUP BY flight_id
)
SELECT
    marked_flights.* EXCLUDE (dep_delay) REPLACE (
        coalesce(dep_delay_new, -1) AS dep_delay_new,
        numbers[:21] AS origin_weather,
        numbers[22:] AS dest_weather
    ),
    COLUMNS('_last3m$')
FROM marked_flights JOIN filled USING (flight_id) JOIN aircraft_history_months USING (flight_id)
