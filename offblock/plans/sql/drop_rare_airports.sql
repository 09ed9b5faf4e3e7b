-- uses: ingest_flights
SELECT flight_id, origin_airport_id, count(*) OVER (PARTITION BY origin_airport_id) AS airport_flights
FROM ingest_flights
QUALIFY airport_flights >= 5
