-- uses: explored_values
WITH chosen AS (
    FROM explored_values WHERE name NOT IN ('dep_delay', 'year', 'hourly_altimeter_setting')
)
SELECT side, a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS pair_count,
    CASE WHEN min(a.value + 0 * b.value) < max(a.value + 0 * b.value)
        AND min(b.value + 0 * a.value) < max(b.value + 0 * a.value)
        THEN corr(a.value, b.value) END AS correlation
FROM chosen a JOIN chosen b USING (flight_id, side)
GROUP BY side, column_a, column_b
