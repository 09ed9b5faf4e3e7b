-- uses: explored_values, correlation_matrix
WITH nulls AS (
    SELECT side, name, count(*) - count(value) AS null_count
    FROM explored_values
    WHERE name NOT IN ('dep_delay_new', 'cancelled')
    GROUP BY ALL
), judged AS (
    SELECT pair.side, column_a AS column_name, a.null_count,
        min(column_b) FILTER (
            abs(correlation) >= 0.7 AND (a.null_count, column_b) > (b.null_count, column_a)
        ) AS lost_to
    FROM correlation_matrix pair
    JOIN nulls a ON (a.side, a.name) = (pair.side, column_a)
    JOIN nulls b ON (b.side, b.name) = (pair.side, column_b)
    GROUP BY ALL
)
SELECT side, column_name, null_count, lost_to IS NULL AS kept, lost_to FROM judged
