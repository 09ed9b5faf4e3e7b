-- uses: departure_times, holiday_calendar
SELECT flight_id, scheduled_departure_utc::date AS utc_date, year(utc_date)::int AS year,
    CASE WHEN utc_date < '2020-01-17' THEN 0
        WHEN utc_date < '2020-03-15' THEN 1
        WHEN utc_date < '2020-08-06' THEN 4
        WHEN utc_date < '2021-04-02' THEN 3
        WHEN utc_date IS NOT NULL THEN 2 END AS c19,
    holiday, holiday_in2dayrange
FROM departure_times LEFT JOIN holiday_calendar ON calendar_date = local_timestamp::date
