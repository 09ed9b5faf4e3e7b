-- uses: judged_forecasts
-- The Mann-Whitney statistic, from mid-ranks.
WITH ranked AS (
    SELECT model_name, label,
        rank() OVER (PARTITION BY model_name ORDER BY score)
            + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank
    FROM judged_forecasts
    WHERE label < 2 AND NOT isnan(score)
)
SELECT model_name, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY model_name
