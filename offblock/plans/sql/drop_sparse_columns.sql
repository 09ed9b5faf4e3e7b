-- uses: joined_null_counts
SELECT side || '_' || name AS column_name, row_count, null_count, null_count / row_count AS null_share,
    100 * null_count < 88 * row_count AS kept
FROM joined_null_counts
