-- uses: scheduled_flights
-- Every flight's record over each kind of history; -1 where it needs an aircraft and has none.
WITH pairs AS (
    SELECT f.flight_id, h.dep_delay_15, h.cancelled,
        epoch(f.departure - h.departure) / 3600 AS hours,
        date_diff('day', date_trunc('month', h.departure), date_trunc('month', f.departure)) AS days
    FROM scheduled_flights f JOIN scheduled_flights h USING (tail_num)
), history AS (
    SELECT flight_id, 'last1d' AS kind, dep_delay_15, cancelled FROM pairs WHERE hours BETWEEN 1 AND 24
    UNION ALL
    SELECT flight_id, 'last90d', dep_delay_15, cancelled FROM pairs WHERE hours BETWEEN 1 AND 2160
    UNION ALL
    SELECT flight_id, 'last3m', dep_delay_15, cancelled FROM pairs WHERE days BETWEEN 0 AND 89
    UNION ALL
    SELECT flight_id, 'month', dep_delay_15, cancelled FROM pairs WHERE days = 0
    UNION ALL
    SELECT f.flight_id, 'route', h.dep_delay_15, h.cancelled
    FROM scheduled_flights f JOIN scheduled_flights h USING (origin_airport_id, dest_airport_id)
    WHERE epoch(f.departure - h.departure) / 3600 BETWEEN 1 AND 2160
), wanted AS (
    SELECT flight_id, kind, tail_num IS NULL AND kind <> 'route' AS nameless
    FROM (SELECT *, unnest(['last1d', 'last90d', 'last3m', 'month', 'route']) AS kind FROM scheduled_flights)
)
SELECT flight_id, kind,
    if(nameless, -1, count(cancelled)) AS count_flights,
    if(nameless, -1, coalesce(sum(dep_delay_15), 0))::bigint AS no_delays,
    if(nameless, -1, coalesce(sum(cancelled), 0))::bigint AS no_cancellation,
    if(nameless, -1, avg(dep_delay_15)) AS perc_delays,
    if(nameless, -1, avg(cancelled)) AS perc_cancellation
FROM wanted LEFT JOIN history USING (flight_id, kind)
GROUP BY flight_id, kind, nameless
