-- uses: judged_forecasts
SELECT model_name, count(*) AS flights, avg(abs(predicted_minutes - dep_delay_new)) AS mae,
    avg((predicted_minutes - dep_delay_new) ** 2) AS mse, sqrt(mse) AS rmse,
    1 - mse / nullif(var_pop(dep_delay_new), 0) AS r2,
    if(count(*) > 47, 1 - (1 - r2) * (count(*) - 1) / (count(*) - 47), NULL) AS adjusted_r2
FROM judged_forecasts
WHERE cancelled = 0 AND dep_delay_new IS NOT NULL AND isfinite(predicted_minutes)
GROUP BY model_name
