-- uses: ingest_flights, flight_outcomes
SELECT year, trim(dep_time_blk, ' ') AS dep_time_blk, count(*) AS flights,
    count(*) FILTER (outcome.dep_delay >= 15) AS delayed
FROM ingest_flights JOIN flight_outcomes outcome USING (flight_id)
GROUP BY 1, 2
