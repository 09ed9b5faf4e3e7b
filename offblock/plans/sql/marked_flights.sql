-- uses: build_clean_table
SELECT * EXCLUDE (taxi_out, taxi_in) REPLACE (
    coalesce(tail_num, 'no_data') AS tail_num,
    coalesce(type, 'no_data') AS type,
    coalesce(elevation_ft, -9999) AS elevation_ft,
    coalesce(holiday, -1) AS holiday,
    coalesce(holiday_in2dayrange, -1) AS holiday_in2dayrange,
    [coalesce(sky, 'no_data') FOR sky IN sky_texts] AS sky_texts
)
FROM build_clean_table
WHERE scheduled_departure_utc IS NOT NULL
