-- uses: build_joined_table, weather_features
WITH names AS (
    SELECT list(name ORDER BY place) || [
        'hourly_sky_conditions', 'hourly_present_weather_type', 'sunrise', 'sunset', 'awnd', 'cdsd', 'cldd',
        'dsnw', 'hdsd', 'htdd', 'normals_cooling_degree_day', 'normals_heating_degree_day'
    ]
    FROM weather_features
    WHERE place <= 14
), sides AS (
    SELECT unnest(['origin', 'dest']) AS side, unnest([origin_weather, dest_weather]) AS texts
    FROM build_joined_table
)
SELECT side, place, name, count(*) AS row_count, count(*) - count(text) AS null_count
FROM (
    SELECT side, unnest(texts) AS text, generate_subscripts(texts, 1) AS place, unnest((FROM names)) AS name
    FROM sides
)
GROUP BY ALL
