WITH parsed AS (
    SELECT line_id, [
        nullif(CASE WHEN text LIKE '"%' THEN replace(text[2:-2], '""', '"') ELSE text END, '')
        FOR text IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS f
    FROM airport_lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){18}')
)
SELECT line_id, f[1] AS id, f[2] AS ident, f[3] AS type, f[4] AS name, f[5] AS latitude_deg,
    f[6] AS longitude_deg, f[7] AS elevation_ft, f[8] AS continent, f[9] AS iso_country,
    f[10] AS iso_region, f[11] AS municipality, f[12] AS scheduled_service, f[13] AS gps_code,
    f[14] AS iata_code, f[15] AS local_code, f[16] AS home_link, f[17] AS wikipedia_link,
    f[18] AS keywords
FROM parsed
WHERE f[1] IS DISTINCT FROM 'id'
