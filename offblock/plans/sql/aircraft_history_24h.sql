-- uses: track_records
SELECT flight_id, COLUMNS('^(count|no|perc)_.*') AS "\0_last1d" FROM track_records WHERE kind = 'last1d'
