-- uses: clean_flights
SELECT flight_id, scheduled_departure_utc AS departure, tail_num, origin_airport_id, dest_airport_id,
    dep_delay_15, cancelled
FROM clean_flights
WHERE departure IS NOT NULL
