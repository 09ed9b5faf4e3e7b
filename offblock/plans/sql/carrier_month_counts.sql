-- uses: ingest_flights, flight_outcomes
SELECT trim(op_unique_carrier, ' ') AS op_unique_carrier, year, month, count(*) AS flights,
    sum(dep_delay_15)::bigint AS delayed, sum(outcome.cancelled)::bigint AS cancelled
FROM ingest_flights JOIN flight_outcomes outcome USING (flight_id)
GROUP BY 1, 2, 3
