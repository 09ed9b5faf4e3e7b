-- uses: raw_cells
SELECT table_name, year, column_name, count(*) AS row_count, count(*) FILTER (missing) AS missing_count
FROM raw_cells
WHERE table_name IN ('flights', 'weather')
GROUP BY ALL
HAVING missing_count > 0
