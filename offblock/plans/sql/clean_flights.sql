-- uses: ingest_flights, coded_airports, departure_times, flight_outcomes, flight_calendar
SELECT flight_id, local_timestamp, trim(timezone, ' ') AS timezone, scheduled_departure_utc, hour_utc,
    label, calendar.year, quarter, month, day_of_month, day_of_week,
    trim(dep_time_blk, ' ') AS dep_time_blk, trim(op_unique_carrier, ' ') AS op_unique_carrier, tail_num,
    op_carrier_fl_num::text AS op_carrier_fl_num, dep_delay_15, o.dep_delay, o.dep_delay_new, o.cancelled,
    trim(COLUMNS('^origin(_airport_id|_city_name|_state_abr)?$')::text, ' ') AS "\0",
    try_cast(trunc(try_cast(regexp_extract(elevation_ft, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS double)) AS int)
        AS elevation_ft,
    trim(type, ' ') AS type,
    trim(COLUMNS('^dest(_airport_id|_city_name|_state_abr)?$')::text, ' ') AS "\0",
    try_cast(trunc(COLUMNS('^(taxi_out|taxi_in|distance)$')) AS int) AS "\0",
    distance_group, holiday, holiday_in2dayrange, c19,
    [o.carrier_delay, o.weather_delay, o.nas_delay, o.security_delay, o.late_aircraft_delay] AS causes
FROM ingest_flights
JOIN departure_times USING (flight_id)
JOIN flight_outcomes o USING (flight_id)
JOIN flight_calendar calendar USING (flight_id)
LEFT JOIN coded_airports ON iata_code = origin
