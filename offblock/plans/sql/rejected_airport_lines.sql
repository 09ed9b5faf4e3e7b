SELECT line_id, line
FROM airport_lines
WHERE line IS NULL OR NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){18}')
