-- uses: timed_reports
SELECT station, hour_utc, date_utc, reading_id, year, latitude, longitude, elevation, name, report_type,
    source, hourly_altimeter_setting, hourly_dew_point_temperature, hourly_dry_bulb_temperature,
    hourly_precipitation, hourly_pressure_change, hourly_pressure_tendency, hourly_relative_humidity,
    hourly_sea_level_pressure, hourly_station_pressure, hourly_visibility, hourly_wet_bulb_temperature,
    hourly_wind_direction, hourly_wind_gust_speed, hourly_wind_speed, hourly_sky_conditions,
    hourly_present_weather_type, sunrise, sunset, awnd, cdsd, cldd, dsnw, hdsd, htdd,
    normals_cooling_degree_day, normals_heating_degree_day
FROM timed_reports
QUALIFY row_number() OVER (PARTITION BY station, hour_utc ORDER BY date_utc, reading_id) = 1
