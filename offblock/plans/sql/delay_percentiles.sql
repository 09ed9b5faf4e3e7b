-- uses: clean_flights
SELECT dimension, group_value, count(*) AS flights, quantile_cont(dep_delay_new, 0.5) AS p50,
    quantile_cont(dep_delay_new, 0.75) AS p75
FROM (SELECT * REPLACE (month::text AS month) FROM clean_flights WHERE dep_delay_new IS NOT NULL)
    UNPIVOT INCLUDE NULLS (group_value FOR dimension IN (month, op_unique_carrier, type, dep_time_blk))
GROUP BY dimension, group_value
