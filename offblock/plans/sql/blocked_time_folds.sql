-- uses: departure_times
WITH ranked AS (
    SELECT flight_id, scheduled_departure_utc,
        rank() OVER (ORDER BY scheduled_departure_utc) - 1 AS earlier, count(*) OVER () AS total
    FROM departure_times
    WHERE year(scheduled_departure_utc) BETWEEN 2015 AND 2020
)
SELECT flight_id, scheduled_departure_utc, (1 + 5 * earlier // total)::int AS fold,
    if(10 * (5 * earlier % total) < 7 * total, 'train', 'validation') AS fold_role
FROM ranked
