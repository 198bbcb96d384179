-- Tested varieties with size, style flags and numeric yields. Letters beyond ASCII are first
-- replaced by an underscore and white space by a space, since \b and \s know only ASCII here.
WITH plain AS (
    SELECT *, regexp_replace(regexp_replace(lower(description), '[^\PL[:ascii:]]|[^\PN[:ascii:]]', '_', 'g'),
                             '[^\PZ ]|[\v\x85]', chr(9), 'g') AS d
    FROM report_brand_repair
)
SELECT doc_id, page, line_key, brand_name, description,
       CASE WHEN regexp_matches(d, '(^|\D)100($|\D)') THEN '100'
            WHEN regexp_matches(d, '\bkings?\b') THEN 'King' ELSE 'Reg' END AS size,
       regexp_matches(d, '\bf\b|full\s*filter')::INT AS f,
       regexp_matches(d, '\bnf\b|non[-\s]*filter')::INT AS nf,
       regexp_matches(d, '\bhp\b|hard\s*pack')::INT AS hp,
       regexp_matches(d, '\bsp\b|soft\s*pack')::INT AS sp,
       regexp_matches(d, 'ultra(-|\s*)lt|ultra light|ultima')::INT AS ultra_lt,
       (regexp_matches(d, '\blt\b|light') AND ultra_lt = 0)::INT AS lt,
       regexp_matches(d, '\bff\b|full\s*flavor')::INT AS ff,
       contains(d, 'menthol')::INT AS menthol,
       regexp_matches(d, '\bgeneric\b')::INT AS generic,
       regexp_matches(d, '\bdlx\b|deluxe')::INT AS dlx,
       regexp_matches(d, '\bspecial\b')::INT AS special,
       regexp_matches(d, 'sup\s*slim|super[-\s]*slim')::INT AS supslim,
       (regexp_matches(d, '\bslims?\b') AND supslim = 0)::INT AS slim,
       tar, nic, co,
       if(tar LIKE '<%', '<', '') AS tar_op, try_cast(ltrim(tar, '<') AS DOUBLE) AS tar_value,
       if(nic LIKE '<%', '<', '') AS nic_op, try_cast(ltrim(nic, '<') AS DOUBLE) AS nic_value,
       if(co LIKE '<%', '<', '') AS co_op, try_cast(ltrim(co, '<') AS DOUBLE) AS co_value,
       manufacturer_tested,
       (upper(brand_name) IN ('BEST BUY', 'BARGAIN BUY', 'ALL AMERICAN VALUE', 'ALL-AMERICAN VALUE',
                              'AMERICAN VALUE', 'THRIVO VALUE'))::INT AS value_brand
FROM plain
