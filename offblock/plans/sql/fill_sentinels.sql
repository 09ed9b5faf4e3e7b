-- uses: typed_weather, sky_texts
SELECT reading_id,
    coalesce(hourly_altimeter_setting, 99999) AS hourly_altimeter_setting,
    coalesce(COLUMNS('hourly_(dew_point|dry_bulb)_temperature'), 9999) AS "\0",
    coalesce(hourly_precipitation, 99) AS hourly_precipitation,
    coalesce(COLUMNS('hourly_pressure_(change|tendency)'), 999) AS "\0",
    coalesce(hourly_relative_humidity, 99) AS hourly_relative_humidity,
    coalesce(COLUMNS('hourly_(sea_level|station)_pressure'), 99999) AS "\0",
    coalesce(hourly_visibility, 999999) AS hourly_visibility,
    coalesce(hourly_wet_bulb_temperature, 9999) AS hourly_wet_bulb_temperature,
    coalesce(hourly_wind_direction, 99999) AS hourly_wind_direction,
    coalesce(hourly_wind_gust_speed, 9999) AS hourly_wind_gust_speed,
    coalesce(hourly_wind_speed, 99999) AS hourly_wind_speed,
    coalesce(trim(sky, ' '), 'no_data') AS hourly_sky_conditions
FROM typed_weather JOIN sky_texts USING (reading_id)
