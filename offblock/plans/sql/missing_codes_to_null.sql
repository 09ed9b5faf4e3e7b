-- uses: typed_weather
SELECT reading_id,
    nullif(nullif(nullif(nullif(COLUMNS('hourly_.*'), 999), 9999), 99999), 999999) AS "\0",
    len([value FOR value IN readings IF value IN (999, 9999, 99999, 999999)])::int AS codes_found
FROM (SELECT *, list_value(*COLUMNS('hourly_.*')) AS readings FROM typed_weather)
