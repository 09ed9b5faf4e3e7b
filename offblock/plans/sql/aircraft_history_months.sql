-- uses: track_records
FROM (SELECT flight_id, COLUMNS('^(count|no|perc)_.*') AS "\0_last3m" FROM track_records WHERE kind = 'last3m')
JOIN (SELECT flight_id, COLUMNS('^(count|no|perc)_.*') AS "\0_month" FROM track_records WHERE kind = 'month')
    USING (flight_id)
