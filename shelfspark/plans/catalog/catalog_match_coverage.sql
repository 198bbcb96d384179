-- The part of the enriched catalog that has a clear brand, and its rows per yield level.
WITH marked AS (
    SELECT regexp_replace(coalesce(descrip, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS descrip,
           regexp_replace(coalesce(upc, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS upc,
           upper(coalesce(brand, '')) NOT IN ('', 'NA', 'N/A', 'UNK', 'UNKNOWN') AS clear, tnco_key_level
    FROM enrich_catalog
)
SELECT count(*) AS n_rows, count(DISTINCT descrip) AS n_descriptions, count(DISTINCT upc) AS n_upcs,
       count(*) FILTER (clear) AS n_branded,
       n_branded / greatest(n_rows, 1) AS row_coverage,
       count(DISTINCT descrip) FILTER (clear) / greatest(n_descriptions, 1) AS description_coverage,
       count(DISTINCT upc) FILTER (clear) / greatest(n_upcs, 1) AS upc_coverage,
       count(*) FILTER (tnco_key_level = 'brand+size+pack') AS n_level_pack,
       count(*) FILTER (tnco_key_level = 'brand+size') AS n_level_size,
       count(*) FILTER (tnco_key_level = 'brand') AS n_level_brand,
       count(*) FILTER (tnco_key_level = 'none') AS n_level_none
FROM marked
