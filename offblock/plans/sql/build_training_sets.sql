-- uses: split_by_time, flight_outcomes, standardize_features, one_hot_categories
SELECT flight_id, split_name, label, dep_delay_new, scaled,
    [place + 46 FOR place IN hot_positions] AS hot_positions, vector_width + 46 AS feature_count
FROM split_by_time
JOIN flight_outcomes USING (flight_id)
JOIN standardize_features USING (flight_id)
JOIN one_hot_categories USING (flight_id)
WHERE label < 2 AND dep_delay_new IS NOT NULL
