-- uses: clean_flights
-- The p-value is one minus the series of the regularised lower incomplete gamma function.
WITH observed AS (
    SELECT feature, category, count(*) AS total, sum(dep_delay_15) AS delayed
    FROM (
        SELECT dep_delay_15,
            COLUMNS('^(holiday.*|c19|distance_group|op_unique_carrier|type|.*_(airport_id|city_name|state_abr))$')::text
        FROM clean_flights
        WHERE year < 2021
    ) UNPIVOT INCLUDE NULLS (category FOR feature IN (COLUMNS(* EXCLUDE (dep_delay_15))))
    GROUP BY ALL
), expected AS (
    SELECT *, sum(delayed) OVER (PARTITION BY feature) / sum(total) OVER (PARTITION BY feature) AS share
    FROM observed
), tests AS (
    SELECT feature,
        if(share IN (0, 1), 0, count(*) - 1)::int AS degrees_of_freedom,
        if(degrees_of_freedom = 0, 0, sum((delayed - total * share) ** 2 / (total * share * (1 - share)))) AS statistic
    FROM expected
    GROUP BY feature, share
)
SELECT feature, statistic, degrees_of_freedom,
    if(statistic = 0, 1, round(greatest(0, 1 - list_sum([
        exp((degrees_of_freedom / 2 + n) * ln(statistic / 2) - statistic / 2 - lgamma(degrees_of_freedom / 2 + n + 1))
        FOR n IN range(statistic::bigint + 200)
    ])), 6)) AS p_value
FROM tests
