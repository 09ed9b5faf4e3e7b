-- uses: clean_flights, top_outcome_rates
SELECT measure, origin_airport_id::bigint AS origin_airport_id, month, count(*) AS flights,
    sum(hit)::bigint AS hits, sum(hit) / count(*) AS rate
FROM (
    SELECT measure, origin_airport_id, month, if(measure = 'delayed', dep_delay_15, cancelled) AS hit
    FROM clean_flights JOIN top_outcome_rates ON group_value = origin_airport_id
    WHERE year < 2021 AND dimension = 'origin_airport_id' AND rate_rank <= 5
)
GROUP BY ALL
