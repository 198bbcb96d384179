-- The ranked brand names and aliases of each source of tests.
WITH spellings AS (
    SELECT source, brand, false AS is_alias FROM laboratory_tests
    UNION ALL
    SELECT source, unnest(['ALL AMERICAN VALUE', 'ALL-AMERICAN VALUE', 'AMERICAN VALUE', 'PENNIK SAVER']), true
    FROM (VALUES ('typed'), ('printed')) sources(source)
), entries AS (
    SELECT source, brand, trim(regexp_replace(upper(replace(brand, 'ß', 'ss')), '[^\pL\pN_&]+', ' ', 'g')) AS brand_norm,
           bool_and(is_alias) AS is_alias
    FROM spellings
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY source ORDER BY length(brand) DESC, is_alias, brand)::INT AS priority
FROM entries
WHERE brand_norm <> ''
