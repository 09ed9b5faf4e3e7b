-- uses: sky_texts
SELECT reading_id,
    len(regexp_extract_all(sky, 'SCT'))::int AS sky_sct,
    len(regexp_extract_all(sky, 'OVC'))::int AS sky_ovc,
    len(regexp_extract_all(sky, 'FEW'))::int AS sky_few,
    len(regexp_extract_all(sky, 'BKN'))::int AS sky_bkn,
    len(regexp_extract_all(sky, 'VV'))::int AS sky_vv,
    len(regexp_extract_all(sky, 'SKC'))::int AS sky_skc,
    len(regexp_extract_all(sky, 'CLR'))::int AS sky_clr,
    if(sky_sct > 0, 1, 0) AS has_sct,
    if(sky_ovc > 0, 1, 0) AS has_ovc,
    if(sky_few > 0, 1, 0) AS has_few,
    if(sky_bkn > 0, 1, 0) AS has_bkn,
    if(sky_vv > 0, 1, 0) AS has_vv,
    if(sky_skc + sky_clr > 0, 1, 0) AS has_clear
FROM sky_texts
