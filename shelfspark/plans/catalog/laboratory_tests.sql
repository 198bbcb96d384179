-- Tested varieties from both sources: typed in by hand, and rebuilt from printed words.
WITH trimmed AS (
    SELECT regexp_replace(COLUMNS(* EXCLUDE (line_no)), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FROM lab_report
), numbers AS (
    SELECT brand_name, size_class, hp, sp,
           try_cast(regexp_extract(replace(regexp_replace(COLUMNS(['tar', 'nic', 'co']), '^<', ''), ',', ''),
                                   '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})?\s*$') AS DOUBLE)
    FROM trimmed
)
SELECT 'typed' AS source, brand_name AS brand, coalesce(nullif(size_class, ''), 'Reg') AS size,
       CASE WHEN hp IN ('1', 'True', 'TRUE', 'true') THEN 'HP'
            WHEN sp IN ('1', 'True', 'TRUE', 'true') THEN 'SP' ELSE 'UNK' END AS pack,
       tar, nic, co
FROM numbers
UNION ALL
SELECT 'printed', brand_name, size, CASE WHEN hp = 1 THEN 'HP' WHEN sp = 1 THEN 'SP' ELSE 'UNK' END,
       tar_value, nic_value, co_value
FROM build_report
