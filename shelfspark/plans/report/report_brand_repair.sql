-- Measured lines whose brand has taken back the description's words up to the first stop word or number.
WITH split AS (
    SELECT *, regexp_extract_all(description, '[^\s\v\x85\pZ]+') AS words
    FROM report_measure_rows
    WHERE brand <> '' OR description <> ''
), stopped AS (
    SELECT *, coalesce(list_min([
        i FOR i IN range(1, len(words) + 1)
        IF regexp_full_match(words[i], '(?i)<?[0-9]+(\.[0-9]+)?|NA')
           OR upper(regexp_replace(words[i], '[^A-Za-z0-9&-]', '', 'g')) IN (
               '100', 'KING', 'KINGS', 'REG', 'REGULAR', 'HP', 'SP', 'F', 'NF', 'FF', 'FULL', 'FLAVOR', 'LIGHT', 'LT',
               'ULTRA', 'ULTRA-LT', 'ULTIMA', 'MILD', 'MENTHOL', 'DLX', 'DELUXE', 'SPECIAL', 'SUP', 'SLIM',
               'SUPERSLIM', 'SUPER', 'BOX', 'BOXES', 'GENERIC')
    ]), len(words) + 1) AS stop
    FROM split
), extended AS (
    SELECT *, array_to_string(list_prepend(brand, words[1:stop - 1]), ' ') AS starred FROM stopped
)
SELECT doc_id, page, line_key,
       regexp_replace(replace(starred, '*', ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS brand_name,
       coalesce(array_to_string(words[stop:], ' '), '') AS description,
       tar, nic, co, contains(starred, '*')::INT AS manufacturer_tested
FROM extended
WHERE NOT regexp_full_match(brand_name, '(?i)brand[\s\pZ]*name')
