-- uses: timed_reports, typed_weather, build_joined_table
WITH reports AS (
    SELECT DISTINCT station, date_utc, reading_id, readings
    FROM timed_reports
    JOIN (SELECT reading_id, list_value(*COLUMNS('hourly_'))::double[] AS readings FROM typed_weather)
        USING (reading_id)
), asked AS (
    SELECT flight_id, origin_station, dest_station, origin_reading_id AS joined_id,
        scheduled_departure_utc - INTERVAL 1 HOUR AS predict_at_utc
    FROM build_joined_table
    WHERE scheduled_departure_utc IS NOT NULL
), latest AS (
    SELECT flight_id, side, reading_id, epoch(predict_at_utc - date_utc)::int AS age, readings
    FROM (UNPIVOT asked ON origin_station, dest_station INTO NAME side VALUE station)
    JOIN reports USING (station)
    WHERE date_utc BETWEEN predict_at_utc - INTERVAL 3 HOUR AND predict_at_utc
    QUALIFY row_number() OVER (PARTITION BY flight_id, side ORDER BY date_utc DESC, reading_id) = 1
)
SELECT asked.flight_id, predict_at_utc,
    o.reading_id AS origin_reading_id, o.age AS origin_age_seconds,
    coalesce(o.readings, list_resize([]::double[], 14)) AS origin_readings,
    d.reading_id AS dest_reading_id, d.age AS dest_age_seconds,
    coalesce(d.readings, list_resize([]::double[], 14)) AS dest_readings,
    coalesce(joined.date_utc > predict_at_utc, false) AS joined_looks_ahead
FROM asked
LEFT JOIN latest o ON o.flight_id = asked.flight_id AND o.side = 'origin_station'
LEFT JOIN latest d ON d.flight_id = asked.flight_id AND d.side = 'dest_station'
LEFT JOIN reports joined ON joined.reading_id = joined_id
