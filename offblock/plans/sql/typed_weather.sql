WITH texts AS (
    SELECT DISTINCT * REPLACE (
        regexp_replace(hourly_pressure_change, '[^0-9.-]', '', 'g') AS hourly_pressure_change
    )
    FROM weather
), numbers AS (
    SELECT reading_id, station,
        try_cast(regexp_extract(COLUMNS('hourly_.*'), '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS double) AS "\0"
    FROM texts
), typed AS (
    SELECT reading_id, station,
        COLUMNS('(setting|precipitation|change|pressure|visibility)$'),
        try_cast(trunc(COLUMNS('.*(temperature|tendency|humidity|direction|speed)$')) AS int) AS "\0"
    FROM numbers
)
SELECT reading_id, station, hourly_altimeter_setting, hourly_dew_point_temperature,
    hourly_dry_bulb_temperature, hourly_precipitation, hourly_pressure_change, hourly_pressure_tendency,
    hourly_relative_humidity, hourly_sea_level_pressure, hourly_station_pressure, hourly_visibility,
    hourly_wet_bulb_temperature, hourly_wind_direction, hourly_wind_gust_speed, hourly_wind_speed
FROM typed
