-- uses: ingest_flights
WITH minutes AS (
    SELECT flight_id, if(cancelled = 1, 1, 0) AS cancelled,
        try_cast(trunc(COLUMNS('.*_delay(_new)?$')) AS int) AS "\0"
    FROM ingest_flights
), labelled AS (
    SELECT *, if(dep_delay_new >= 15, 1, 0) AS dep_delay_15, if(cancelled = 1, 2, dep_delay_15) AS label
    FROM minutes
)
SELECT flight_id, dep_delay, dep_delay_new, cancelled, dep_delay_15, label,
    if(label = 0, 0, coalesce(COLUMNS('(carrier|weather|nas|security|late_aircraft)_delay'), 0)) AS "\0"
FROM labelled
