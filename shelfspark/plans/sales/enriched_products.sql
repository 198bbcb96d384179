-- The first enriched catalog row of each padded code.
WITH digits AS (
    SELECT *, regexp_extract(coalesce(upc, ''), '[0-9]+') AS code, lpad(code, greatest(length(code), 11)::INT, '0') AS padded
    FROM enrich_catalog
)
SELECT padded AS upc, * EXCLUDE (line_no, upc, code, padded) FROM digits QUALIFY line_no = min(line_no) OVER (PARTITION BY padded)
