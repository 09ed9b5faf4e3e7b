-- uses: ingest_flights, flight_outcomes
WITH days AS (
    SELECT fl_date[6:7]::int AS month, fl_date[9:10]::int AS day_of_month,
        sum(dep_delay_15)::bigint AS delayed, sum(1 - dep_delay_15)::bigint AS not_delayed
    FROM ingest_flights JOIN flight_outcomes USING (flight_id)
    WHERE year < 2020 AND fl_date NOT LIKE '%-02-29'
    GROUP BY 1, 2
)
SELECT month, day_of_month, (row_number() OVER week)::int AS day_number, delayed, not_delayed,
    if(count(*) OVER week = 7, avg(COLUMNS('.*delayed$')) OVER week, NULL) AS "\0_avg7"
FROM days
WINDOW week AS (ORDER BY month, day_of_month ROWS 6 PRECEDING)
