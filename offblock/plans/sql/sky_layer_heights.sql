-- uses: sky_texts
SELECT reading_id, kind, try_cast(regexp_extract(sky, kind || ':\d\d? (\d{1,3})', 1) AS int) AS height
FROM (SELECT *, unnest(['FEW', 'SCT', 'BKN', 'OVC', 'VV']) AS kind FROM sky_texts)
WHERE contains(sky, kind) AND height IS NOT NULL
