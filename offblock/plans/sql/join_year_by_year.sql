-- uses: ingest_flights, build_joined_table
SELECT year, count(*) AS flights, count(origin_reading_id) AS with_origin_weather,
    count(dest_reading_id) AS with_dest_weather
FROM build_joined_table JOIN ingest_flights USING (flight_id)
GROUP BY year
