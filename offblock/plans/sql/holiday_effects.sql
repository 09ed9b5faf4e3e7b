-- uses: holiday_calendar, flight_calendar, departure_times, flight_outcomes
WITH named AS (
    SELECT calendar_date AS observed,
        CASE WHEN strftime(observed, '%m-%d') IN ('12-31', '01-01', '01-02') THEN 'new_year'
            WHEN month(observed) = 11 AND day(observed) > 20 THEN 'thanksgiving'
            ELSE ['king', 'presidents', NULL, NULL, 'memorial', 'juneteenth', 'independence', NULL,
                'labor', 'columbus', 'veterans', 'christmas'][month(observed)] END AS name
    FROM holiday_calendar
    WHERE holiday = 1
), rates AS (
    SELECT coalesce(name, 'none') AS holiday_name,
        coalesce(local_timestamp::date - observed, 0)::int AS day_offset,
        count(*) AS flights, sum(dep_delay_15)::bigint AS delayed, sum(cancelled)::bigint AS cancelled,
        avg(dep_delay_15) AS delay_rate, avg(cancelled) AS cancel_rate
    FROM flight_calendar
    JOIN departure_times USING (flight_id)
    JOIN flight_outcomes USING (flight_id)
    LEFT JOIN named ON abs(local_timestamp::date - observed) <= 2
    WHERE year < 2021 AND holiday IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    delay_rate / (SELECT nullif(delay_rate, 0) FROM rates WHERE holiday_name = 'none') AS delay_lift,
    cancel_rate / (SELECT nullif(cancel_rate, 0) FROM rates WHERE holiday_name = 'none') AS cancel_lift
FROM rates
