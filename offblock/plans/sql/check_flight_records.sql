-- uses: ingest_flights
WITH marked AS (
    SELECT year, tail_num, cancellation_code AS code, cancelled IS NOT DISTINCT FROM 1 AS called_off,
        coalesce(NOT isnan(dep_delay), false) AS left_late, coalesce(NOT isnan(arr_delay), false) AS arrived
    FROM ingest_flights JOIN (SELECT DISTINCT flight_id, arr_delay FROM flights) USING (flight_id)
)
SELECT year, count(*) AS flights,
    count(*) FILTER (tail_num IS NULL) AS no_tail_num,
    count(*) FILTER (NOT called_off AND NOT left_late) AS flown_without_delay,
    count(*) FILTER (called_off) AS cancelled,
    count(*) FILTER (called_off AND left_late) AS cancelled_with_delay,
    count(*) FILTER (called_off AND arrived) AS cancelled_with_arrival,
    count(*) FILTER (called_off AND code = 'A') AS by_carrier,
    count(*) FILTER (called_off AND code = 'B') AS by_weather,
    count(*) FILTER (called_off AND code = 'C') AS by_aviation_system,
    count(*) FILTER (called_off AND code = 'D') AS by_security,
    count(*) FILTER (called_off AND coalesce(code, '') NOT IN ('A', 'B', 'C', 'D')) AS by_unknown
FROM marked
GROUP BY year
