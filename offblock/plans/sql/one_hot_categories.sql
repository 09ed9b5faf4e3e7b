-- uses: flight_categories
WITH vocabulary AS (
    SELECT block, category, (row_number() OVER (ORDER BY block, count(*) DESC, category) - 1)::int AS place
    FROM flight_categories
    WHERE year <= 2019 AND category IS NOT NULL
    GROUP BY block, category
)
SELECT flight_id, coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS hot_positions,
    (SELECT count(*)::int FROM vocabulary) AS vector_width
FROM flight_categories LEFT JOIN vocabulary USING (block, category)
GROUP BY flight_id
