-- uses: clean_flights, flight_weather_values
-- One row per flight before the test year, side and numeric column.
SELECT flight_id, side, name, value FROM flight_weather_values WHERE year < 2021 AND place <= 14
UNION ALL
SELECT flight_id, side,
    unnest(['dep_delay', 'dep_delay_new', 'cancelled', 'distance', 'elevation_ft', 'year']),
    unnest([dep_delay, dep_delay_new, cancelled, distance, elevation_ft, year])
FROM (SELECT *, unnest(['origin', 'dest']) AS side FROM clean_flights WHERE year < 2021)
