SELECT DISTINCT origin_airport_id, trim(COLUMNS('^origin(_city_name|_state_abr)?$'), ' ') AS "\0" FROM flights
