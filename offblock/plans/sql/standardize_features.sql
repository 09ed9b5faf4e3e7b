-- uses: build_model_table
WITH vectors AS (
    SELECT flight_id, year,
        [distance] || origin_weather || dest_weather
            || [perc_delays_last1d, perc_cancellation_last1d, elevation_ft] AS numbers
    FROM build_model_table
), cells AS (
    SELECT flight_id, year, unnest(numbers) AS value, generate_subscripts(numbers, 1) AS place FROM vectors
), fitted AS (
    SELECT place, avg(value) AS mean, stddev_samp(value) AS deviation
    FROM cells
    WHERE year <= 2019
    GROUP BY place
    HAVING min(value) < max(value)
)
SELECT flight_id, list(coalesce((value - mean) / deviation, 0) ORDER BY place) AS scaled
FROM cells LEFT JOIN fitted USING (place)
GROUP BY flight_id
