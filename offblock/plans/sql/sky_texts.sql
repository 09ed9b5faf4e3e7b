SELECT DISTINCT reading_id, hourly_sky_conditions AS sky FROM weather
