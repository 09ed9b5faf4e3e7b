-- uses: explored_values
SELECT if(name LIKE 'hourly%', side || '_' || name, name) AS column_name, count(value) AS value_count,
    avg(value) AS mean_value, stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
FROM explored_values
WHERE name LIKE 'hourly%' OR side = 'origin' AND name <> 'cancelled'
GROUP BY column_name
