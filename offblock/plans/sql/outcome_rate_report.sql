-- uses: clean_flights
SELECT dimension, group_value, count(*) AS flights, sum(dep_delay_15)::bigint AS delayed,
    sum(cancelled)::bigint AS cancelled, sum(dep_delay_15) / count(*) AS delay_rate,
    sum(cancelled) / count(*) AS cancel_rate
FROM (SELECT * REPLACE (distance_group::text AS distance_group) FROM clean_flights WHERE year < 2021)
    UNPIVOT INCLUDE NULLS (group_value FOR dimension IN (
        origin_airport_id, origin, type, origin_city_name, op_unique_carrier, origin_state_abr, distance_group
    ))
GROUP BY dimension, group_value
