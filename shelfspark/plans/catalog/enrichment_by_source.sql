-- Each catalog row enriched from each source of tests, by trying every brand on every description.
WITH patterns AS (
    SELECT *, if(brand_norm LIKE '&%', '[^ &]', '(^|[ &])') || replace(brand_norm, ' ', ' ?')
              || if(brand_norm LIKE '%&', '[^ &]', '($|[ &])') AS pattern
    FROM lexicon_by_source
), matches AS (
    SELECT source, line_no, arg_min(brand, priority) FILTER (regexp_matches(descrip_norm, pattern)) AS brand
    FROM parse_catalog_descriptions
    JOIN patterns ON contains(replace(descrip_norm, ' ', ''), replace(brand_norm, ' ', ''))
    GROUP BY ALL
), parsed AS (
    SELECT * FROM (SELECT *, unnest(['typed', 'printed']) AS source FROM upc_catalog)
    LEFT JOIN matches USING (source, line_no)
    JOIN parse_catalog_descriptions USING (line_no)
)
SELECT p.* EXCLUDE (descrip_norm), coalesce(key_level, 'none') AS tnco_key_level, tar_mean, nic_mean, co_mean
FROM parsed p
LEFT JOIN level_means_by_source m
       ON m.source = p.source AND m.brand = p.brand
      AND (key_level = 'brand' OR (m.size = p.size AND (key_level = 'brand+size' OR (m.pack = p.pack AND p.pack <> 'UNK'))))
QUALIFY row_number() OVER (PARTITION BY p.source, line_no ORDER BY length(key_level) DESC) = 1
