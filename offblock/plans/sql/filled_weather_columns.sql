-- uses: flight_weather_values
WITH arrays AS (
    SELECT flight_id, method, side, list(filled ORDER BY place) AS w
    FROM flight_weather_values UNPIVOT INCLUDE NULLS (filled FOR method IN (from_recent, from_next_rows))
    GROUP BY ALL
), named AS (
    SELECT flight_id, method, side,
        w[1] AS hourly_altimeter_setting, w[2]::int AS hourly_dew_point_temperature,
        w[3]::int AS hourly_dry_bulb_temperature, w[4] AS hourly_precipitation,
        w[5] AS hourly_pressure_change, w[6]::int AS hourly_pressure_tendency,
        w[7]::int AS hourly_relative_humidity, w[8] AS hourly_sea_level_pressure,
        w[9] AS hourly_station_pressure, w[10] AS hourly_visibility,
        w[11]::int AS hourly_wet_bulb_temperature, w[12]::int AS hourly_wind_direction,
        w[13]::int AS hourly_wind_gust_speed, w[14]::int AS hourly_wind_speed,
        w[15]::int AS sky_sct, w[16]::int AS sky_ovc, w[17]::int AS sky_few, w[18]::int AS sky_bkn,
        w[19]::int AS sky_vv, w[20]::int AS sky_skc, w[21]::int AS sky_clr
    FROM arrays
)
FROM (SELECT flight_id, method, COLUMNS('^(hourly|sky)_.*') AS "origin_\0" FROM named WHERE side = 'origin')
JOIN (SELECT flight_id, method, COLUMNS('^(hourly|sky)_.*') AS "dest_\0" FROM named WHERE side = 'dest')
    USING (flight_id, method)
