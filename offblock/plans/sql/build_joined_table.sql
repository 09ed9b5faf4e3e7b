-- uses: ingest_flights, ingest_weather, coded_airports, departure_times, flight_stations
WITH reports AS (
    SELECT station, hour_utc, reading_id,
        list_value(*COLUMNS('^(hourly_|sun|normals_|awnd|cdsd|cldd|dsnw|hdsd|htdd)')) AS texts
    FROM ingest_weather
)
SELECT flight_id, fl_date, quarter, month, day_of_month, day_of_week, op_unique_carrier, tail_num,
    op_carrier_fl_num, origin_airport_id, origin, origin_city_name, origin_state_abr, dest_airport_id,
    dest, dest_city_name, dest_state_abr, crs_dep_time, dep_delay, dep_delay_new, dep_time_blk, taxi_out,
    taxi_in, cancelled, diverted, distance, distance_group,
    [carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay] AS causes,
    type, elevation_ft, scheduled_service, times.* EXCLUDE (flight_id), origin_station, dest_station,
    o.reading_id AS origin_reading_id, d.reading_id AS dest_reading_id,
    coalesce(o.texts, list_resize([]::text[], 26)) AS origin_weather,
    coalesce(d.texts, list_resize([]::text[], 26)) AS dest_weather
FROM ingest_flights
JOIN departure_times times USING (flight_id)
JOIN flight_stations USING (flight_id)
LEFT JOIN coded_airports ON iata_code = origin
LEFT JOIN reports o ON o.station = origin_station AND o.hour_utc = origin_hour_utc
LEFT JOIN reports d ON d.station = dest_station AND d.hour_utc = dest_hour_utc
