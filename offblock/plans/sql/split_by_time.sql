-- uses: flight_calendar
SELECT flight_id, year, CASE year WHEN 2021 THEN 'test' WHEN 2020 THEN 'validation' ELSE 'train' END AS split_name
FROM flight_calendar
WHERE year <= 2021
