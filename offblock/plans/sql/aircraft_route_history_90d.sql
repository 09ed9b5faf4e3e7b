-- uses: track_records
FROM (
    SELECT flight_id, COLUMNS('^(count|no|perc)_.*') AS "aircraft_\0_last90d"
    FROM track_records WHERE kind = 'last90d'
) JOIN (
    SELECT flight_id, COLUMNS('^(count|no|perc)_.*') AS "route_\0_last90d"
    FROM track_records WHERE kind = 'route'
) USING (flight_id)
