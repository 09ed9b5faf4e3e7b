-- uses: build_clean_table
SELECT year, measure, floor(dep_delay / 15)::bigint AS delay_bin, floor(widths)::bigint AS weather_bin,
    count(*) AS flights
FROM (
    SELECT year, dep_delay, unnest(['precipitation', 'visibility']) AS measure,
        unnest([origin_weather[4] / 0.0625, origin_weather[10]]) AS widths
    FROM build_clean_table
    WHERE dep_delay_15 = 1
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
