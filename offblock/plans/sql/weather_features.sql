-- Each weather feature's place in a side's array, and its marker for a missing value.
FROM (VALUES
    (1, 'hourly_altimeter_setting', 99999), (2, 'hourly_dew_point_temperature', 9999),
    (3, 'hourly_dry_bulb_temperature', 9999), (4, 'hourly_precipitation', 99),
    (5, 'hourly_pressure_change', 999), (6, 'hourly_pressure_tendency', 999),
    (7, 'hourly_relative_humidity', 99), (8, 'hourly_sea_level_pressure', 99999),
    (9, 'hourly_station_pressure', 99999), (10, 'hourly_visibility', 999999),
    (11, 'hourly_wet_bulb_temperature', 9999), (12, 'hourly_wind_direction', 99999),
    (13, 'hourly_wind_gust_speed', 9999), (14, 'hourly_wind_speed', 99999),
    (15, 'sky_sct', -2), (16, 'sky_ovc', -2), (17, 'sky_few', -2), (18, 'sky_bkn', -2),
    (19, 'sky_vv', -2), (20, 'sky_skc', -2), (21, 'sky_clr', -2)
) features (place, name, marker)
