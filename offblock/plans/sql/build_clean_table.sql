-- uses: clean_flights, build_joined_table, typed_weather, sky_layer_counts, sky_texts
WITH reports AS (
    SELECT reading_id, list_value(*COLUMNS('^(hourly|sky)_')) AS numbers, trim(sky, ' ') AS sky
    FROM typed_weather JOIN sky_layer_counts USING (reading_id) JOIN sky_texts USING (reading_id)
)
SELECT clean_flights.*,
    coalesce(o.numbers, list_resize([]::double[], 21)) AS origin_weather,
    coalesce(d.numbers, list_resize([]::double[], 21)) AS dest_weather,
    [o.sky, d.sky] AS sky_texts
FROM clean_flights
JOIN build_joined_table USING (flight_id)
LEFT JOIN reports o ON o.reading_id = origin_reading_id
LEFT JOIN reports d ON d.reading_id = dest_reading_id
