-- Lines with three measurements in their cells, and lines from which three can be salvaged.
WITH marked AS (
    SELECT *,
           NOT regexp_full_match(tar || ' ' || nic || ' ' || co || ' ', '(?i)((<?[0-9]+(\.[0-9]+)?|NA) ){3}') AS salvaged,
           regexp_extract_all(concat_ws(' ', brand, description, tar, nic, co), '[^\s\v\x85\pZ]+') AS words
    FROM report_line_cells
), located AS (
    SELECT *, [i FOR i IN range(1, len(words) + 1) IF regexp_full_match(words[i], '(?i)<?[0-9]+(\.[0-9]+)?|NA')] AS places
    FROM marked
    WHERE salvaged
)
SELECT * EXCLUDE (words) FROM marked WHERE NOT salvaged
UNION ALL
SELECT doc_id, page, line_key,
       if(places[-3] > 1, words[1], ''),
       if(places[-3] > 2, array_to_string(words[2:places[-3] - 1], ' '), ''),
       words[places[-3]], words[places[-2]], words[places[-1]], true
FROM located
WHERE len(places) >= 3
