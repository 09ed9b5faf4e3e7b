WITH filled AS (
    SELECT
        coalesce(COLUMNS('.*(id|quarter|month|week|fl_num|dep_time|group)$'), 0) AS "\0",
        coalesce(COLUMNS('.*(date|carrier|tail_num|origin|dest|name|abr|blk|code)$'), '') AS "\0",
        [
            if(value IS NULL OR isnan(value), 0, value)
            FOR value IN [COLUMNS('.*(delay|new|_out|_in|air_time|cancelled|diverted|distance)$')]
        ][1] AS "\0"
    FROM (SELECT DISTINCT * FROM flights)
)
(FROM flights LIMIT 0) UNION ALL BY NAME (FROM filled)
