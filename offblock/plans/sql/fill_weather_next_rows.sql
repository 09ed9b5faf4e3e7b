-- uses: filled_weather_columns
SELECT * EXCLUDE (method) FROM filled_weather_columns WHERE method = 'from_next_rows'
