-- uses: clean_flights
SELECT flight_id, year, unnest(range(12)) AS block,
    unnest([
        'year', 'quarter', 'day_of_month', 'day_of_week', 'distance_group', 'holiday_in2dayrange', 'c19',
        'op_unique_carrier', 'type', 'dep_time_blk', 'origin_airport_id', 'dest_airport_id'
    ]) AS feature,
    unnest(
        [year, quarter, day_of_month, day_of_week, distance_group, coalesce(holiday_in2dayrange, -1), c19]::text[]
        || [op_unique_carrier, coalesce(type, 'no_data'), dep_time_blk, origin_airport_id, dest_airport_id]
    ) AS category
FROM clean_flights
WHERE year IS NOT NULL
