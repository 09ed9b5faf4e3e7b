-- uses: ingest_flights, departure_times
SELECT row_number() OVER (ORDER BY scheduled_departure_utc, flight_id)::int AS row_position,
    flight_id, origin, fl_date, crs_dep_time, timezone, local_timestamp, scheduled_departure_utc
FROM ingest_flights JOIN departure_times USING (flight_id)
WHERE scheduled_departure_utc IS NOT NULL
QUALIFY row_position <= 50
