-- uses: joined_null_counts, build_clean_table
WITH raw AS (
    SELECT name, 100 * avg((text IS NULL)::int) AS raw_pct
    FROM (SELECT COLUMNS('hourly_') FROM weather) UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    GROUP BY name
), sides AS (
    SELECT unnest(['origin', 'dest']) AS side, unnest([origin_weather, dest_weather]) AS numbers,
        unnest(sky_texts) AS sky
    FROM build_clean_table
), clean AS (
    SELECT side, place, 100 * avg((text IS NULL)::int) AS clean_pct
    FROM (SELECT side, unnest(numbers[:14]::text[] || [sky]) AS text, unnest(range(1, 16)) AS place FROM sides)
    GROUP BY ALL
)
SELECT side, name AS column_name, raw_pct, 100 * null_count / row_count AS joined_pct, clean_pct
FROM joined_null_counts JOIN clean USING (side, place) JOIN raw USING (name)
