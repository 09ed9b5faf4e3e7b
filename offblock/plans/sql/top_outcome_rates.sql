-- uses: outcome_rate_report
SELECT dimension, measure,
    row_number() OVER (PARTITION BY dimension, measure ORDER BY hits / flights DESC, group_value NULLS LAST)::int
        AS rate_rank,
    group_value, flights, hits, hits / flights AS rate
FROM outcome_rate_report UNPIVOT (hits FOR measure IN (delayed, cancelled))
WHERE dimension IN ('origin_airport_id', 'origin', 'origin_city_name', 'type')
QUALIFY rate_rank <= 50
