-- uses: judged_forecasts
SELECT model_name, label, predicted_label, count(*) AS flights
FROM judged_forecasts
WHERE predicted_label IS NOT NULL
GROUP BY ALL
