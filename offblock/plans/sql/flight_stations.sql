-- uses: ingest_flights, coded_airports, nearest_station
WITH overrides (iata_code, override) AS (
    VALUES ('ISN', 'KISN'), ('PSE', 'TJMZ'), ('PPG', 'PHKO'), ('SJU', 'TJIG'), ('GUM', 'PASY')
), served AS (
    SELECT iata_code, coalesce(override, gps_code) AS call_sign, station_id
    FROM coded_airports
    FULL JOIN overrides USING (iata_code)
    LEFT JOIN nearest_station ON neighbor_call = coalesce(override, gps_code)
)
SELECT flight_id, o.call_sign AS origin_call, o.station_id AS origin_station,
    d.call_sign AS dest_call, d.station_id AS dest_station
FROM ingest_flights
LEFT JOIN served o ON o.iata_code = origin
LEFT JOIN served d ON d.iata_code = dest
