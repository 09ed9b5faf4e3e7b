WITH days AS (
    SELECT unnest(generate_series(DATE '2014-12-01', DATE '2022-01-31', INTERVAL 1 DAY))::date AS d
), holidays AS (
    SELECT d + CASE isodow(d) WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE 0 END AS observed
    FROM days
    WHERE strftime(d, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25')
        OR strftime(d, '%m-%d') = '06-19' AND year(d) >= 2021
        OR strftime(d, '%b %a ') || (day(d) + 6) // 7
            IN ('Jan Mon 3', 'Feb Mon 3', 'Sep Mon 1', 'Oct Mon 2', 'Nov Thu 4')
        OR strftime(d, '%b %a') = 'May Mon' AND day(d) > 24
)
SELECT d AS calendar_date,
    (d IN (FROM holidays))::int AS holiday,
    (EXISTS (FROM holidays WHERE abs(observed - d) <= 2))::int AS holiday_in2dayrange,
    (SELECT count(DISTINCT flight_id) FROM flights WHERE fl_date = d::text) AS flights
FROM days
WHERE d BETWEEN '2014-12-31' AND '2021-12-31'
