-- uses: build_joined_table
SELECT origin_airport_id, count(*) AS flights,
    count(*) FILTER (origin_station IS NULL) AS no_station,
    count(origin_station) FILTER (scheduled_departure_utc IS NULL) AS no_time,
    count(origin_station) FILTER (scheduled_departure_utc IS NOT NULL AND origin_reading_id IS NULL) AS no_report,
    count(origin_reading_id) AS with_report,
    with_report / count(*) AS coverage
FROM build_joined_table
GROUP BY origin_airport_id
