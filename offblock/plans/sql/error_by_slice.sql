-- uses: clean_flights
WITH judged AS (
    SELECT *, (predicted_label = label)::int AS hit
    FROM (SELECT DISTINCT * FROM predictions) JOIN clean_flights USING (flight_id)
    WHERE predicted_label IS NOT NULL AND label < 2
), blamed AS (
    SELECT model_name, label, hit, unnest(causes) AS minutes,
        unnest(['carrier_delay', 'weather_delay', 'nas_delay', 'security_delay', 'late_aircraft_delay']) AS cause
    FROM judged
), slices AS (
    SELECT model_name, label, hit,
        unnest(['type', 'origin_state_abr', 'dest_state_abr', 'month', 'day_of_week']) AS dimension,
        unnest([type, origin_state_abr, dest_state_abr, month::text, day_of_week::text]) AS group_value
    FROM judged
    UNION ALL
    SELECT model_name, label, hit, 'delay_cause', cause FROM blamed WHERE minutes > 0
    UNION ALL
    SELECT model_name, label, hit, 'delay_cause', 'none' FROM judged WHERE list_max(causes) <= 0
)
SELECT model_name, dimension, group_value, count(*) AS flights, sum(hit)::bigint AS correct,
    sum(label)::bigint AS delayed, sum(hit * label)::bigint AS delayed_found, correct / count(*) AS accuracy,
    delayed_found / nullif(delayed, 0) AS delayed_recall
FROM slices
GROUP BY model_name, dimension, group_value
