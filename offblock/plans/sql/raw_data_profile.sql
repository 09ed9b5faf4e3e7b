-- uses: raw_cells
SELECT table_name, column_name, count(*) AS row_count,
    (count(*) OVER (PARTITION BY table_name))::int AS column_count,
    count(*) FILTER (missing) AS missing_count, missing_count / row_count AS missing_share
FROM raw_cells
GROUP BY table_name, column_name
