-- uses: flight_categories
SELECT feature, category, count(*) AS flights,
    (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::int AS category_index
FROM flight_categories
WHERE year <= 2019 AND category IS NOT NULL
GROUP BY feature, category
