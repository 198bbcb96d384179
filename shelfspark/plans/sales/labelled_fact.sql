-- The fact with trimmed brands, and whether each line is labelled or of an excluded brand.
WITH trimmed AS (
    SELECT * REPLACE (regexp_replace(brand, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS brand) FROM build_sales_fact
)
SELECT *, lower(regexp_replace(brand, '[\s\v\x85\pZ]+', ' ', 'g')) AS brand_clean,
       (cigar > 0 OR snuff > 0 OR loose_tobacco > 0) IS TRUE AS other_tobacco,
       (brand <> '' OR generic_hardcoded > 0 OR other_tobacco) IS TRUE AS labelled,
       (upper(brand) IN ('DORAL', 'KESTRAVO')) IS TRUE AS excluded_brand
FROM trimmed
