-- uses: confusion_matrix
WITH classes AS (
    SELECT DISTINCT model_name, unnest([label, predicted_label]) AS class FROM confusion_matrix
), counts AS (
    SELECT model_name, class,
        sum(if(label = class, flights, 0))::bigint AS support,
        sum(if(predicted_label = class, flights, 0)) AS predicted,
        sum(if(label = class AND predicted_label = class, flights, 0)) AS correct
    FROM classes JOIN confusion_matrix USING (model_name)
    GROUP BY ALL
), per_class AS (
    SELECT *, if(predicted = 0, 0, correct / predicted) AS p, if(support = 0, 0, correct / support) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1
    FROM counts
)
SELECT model_name, class AS label, support, p AS class_precision, r AS class_recall, f1 AS class_f1,
    sum(correct) OVER model / sum(support) OVER model AS accuracy,
    sum(f1 * support) OVER model / sum(support) OVER model AS weighted_f1
FROM per_class
WINDOW model AS (PARTITION BY model_name)
