-- uses: build_clean_table
SELECT op_unique_carrier, label, count(*) AS flights,
    count(*) / sum(count(*)) OVER (PARTITION BY op_unique_carrier) AS share,
    avg(origin_weather[10]) AS mean_visibility, avg(origin_weather[4]) AS mean_precipitation,
    avg(origin_weather[14]) AS mean_wind_speed
FROM build_clean_table
GROUP BY op_unique_carrier, label
