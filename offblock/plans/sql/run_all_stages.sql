-- uses: ingest_flights, ingest_weather, departure_times
FROM (VALUES
    ('ingest_flights', 1, (SELECT count(*) FROM ingest_flights), 36, true),
    ('ingest_weather', 2, (SELECT count(*) FROM ingest_weather), 37, true),
    ('build_joined_table', 3, (SELECT count(*) FROM ingest_flights), 43, true),
    ('build_clean_table', 4, (SELECT count(*) FROM ingest_flights), 40, false),
    ('build_analysis_table', 5, (SELECT count(scheduled_departure_utc) FROM departure_times), 42, false)
) stages (stage, stage_number, row_count, column_count, reused)
