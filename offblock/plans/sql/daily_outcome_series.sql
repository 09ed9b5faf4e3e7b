-- uses: flight_calendar, flight_outcomes
WITH days AS (
    SELECT utc_date, c19, count(*) AS flights, sum(dep_delay_15)::bigint AS delayed,
        sum(1 - dep_delay_15)::bigint AS not_delayed, sum(cancelled)::bigint AS cancelled,
        avg(dep_delay_15) AS delay_rate, avg(cancelled) AS cancel_rate
    FROM flight_calendar JOIN flight_outcomes USING (flight_id)
    WHERE year IN (2019, 2020)
    GROUP BY utc_date, c19
)
SELECT *, if(count(*) OVER week = 7, avg(COLUMNS('.*(delayed|rate)$')) OVER week, NULL) AS "\0_avg7"
FROM days
WINDOW week AS (ORDER BY utc_date ROWS 6 PRECEDING)
