-- uses: ingest_flights
SELECT year, dep_delay_group, count(*) AS flights, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM ingest_flights
WHERE dep_delay_group IS NOT NULL
GROUP BY year, dep_delay_group
