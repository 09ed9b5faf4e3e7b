SELECT *,
    CASE WHEN regexp_full_match(fl_date, '\d{4}-\d\d-\d\d') AND fl_date >= '0001'
        THEN year(try_cast(fl_date AS date))::int END AS year
FROM (SELECT DISTINCT * EXCLUDE (arr_delay, air_time) FROM flights)
