SELECT iata_code, longitude_deg, latitude_deg,
    nullif(COLUMNS('^(gps_code|type|elevation_ft|scheduled_service)$'), 'nan') AS "\1"
FROM airports
WHERE iata_code <> 'nan'
QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY id) = 1
