-- One row per value of the raw tables. A NaN reads 'nan' as text, like the placeholder.
WITH cells AS (
    SELECT 'flights' AS table_name, *
    FROM (SELECT fl_date AS dated, COLUMNS(*)::text FROM flights)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (dated))))
    UNION ALL
    SELECT 'weather', *
    FROM (SELECT date AS dated, COLUMNS(*)::text FROM weather)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (dated))))
    UNION ALL
    SELECT 'stations', NULL, *
    FROM (SELECT COLUMNS(*)::text FROM stations) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'airports', NULL, * FROM airports UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, try_cast(regexp_extract(dated, '^\d{4}') AS int) AS year,
    value IS NULL OR value = 'nan' AS missing
FROM cells
