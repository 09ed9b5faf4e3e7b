-- uses: ingest_flights, flight_stations
SELECT origin_station AS station_id, count(DISTINCT origin_airport_id) AS airports, count(*) AS flights
FROM ingest_flights JOIN flight_stations USING (flight_id)
GROUP BY origin_station
