-- Normalized descriptions and their keywords. In d, letters beyond ASCII become an underscore for the sake of \b.
WITH normalized AS (
    SELECT line_no,
           trim(regexp_replace(upper(replace(coalesce(descrip, ''), 'ß', 'ss')), '[^\pL\pN_&]+', ' ', 'g')) AS descrip_norm,
           regexp_replace(descrip_norm, '[^[:ascii:]]', '_', 'g') AS d
    FROM upc_catalog
)
SELECT line_no, descrip_norm,
       CASE WHEN regexp_matches(descrip_norm, '(^|\P{Nd})100($|\P{Nd})') THEN '100'
            WHEN regexp_matches(d, '\bKINGS?\b') THEN 'King' ELSE 'Reg' END AS size,
       CASE WHEN regexp_matches(d, '\b(HP|HARD\s*PACK|BOX|BOXES)\b') THEN 'HP'
            WHEN regexp_matches(d, '\b(SP|SOFT\s*PACK)\b') THEN 'SP' ELSE 'UNK' END AS pack,
       contains(d, 'MENTHOL')::INT AS menthol,
       regexp_matches(d, '\b(DLX|DELUXE)\b')::INT AS dlx,
       regexp_matches(d, '\bSPECIAL\b')::INT AS special,
       regexp_matches(d, '\b(SUPER\s*SLIM|SUPSLIM)\b')::INT AS supslim,
       (regexp_matches(d, '\bSLIMS?\b') AND supslim = 0)::INT AS slim,
       regexp_matches(d, '\bGENERIC\b')::INT AS generic,
       regexp_matches(d, '\bCARTONS?\b')::INT AS carton,
       regexp_matches(d, '\bSINGLE\b')::INT AS single,
       regexp_matches(d, '\b(PACK|PK)\b')::INT AS pack_kw
FROM normalized
