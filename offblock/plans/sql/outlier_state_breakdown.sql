-- uses: clean_flights, outcome_rate_report
WITH worst AS (
    SELECT group_value FROM outcome_rate_report
    WHERE dimension = 'origin_state_abr' AND group_value IS NOT NULL
    ORDER BY delay_rate DESC, group_value
    LIMIT 1
)
SELECT dimension, group_value, origin_state_abr, count(*) AS flights, sum(dep_delay_15)::bigint AS delayed
FROM (
    SELECT * REPLACE (year::text AS year) FROM clean_flights WHERE year < 2021 AND origin_state_abr IN (FROM worst)
) UNPIVOT INCLUDE NULLS (group_value FOR dimension IN (year, op_unique_carrier, origin))
GROUP BY ALL
