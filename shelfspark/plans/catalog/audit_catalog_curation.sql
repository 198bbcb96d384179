-- Attributes on which the enriched and the curated catalog disagree, with the sales of the code.
WITH sides AS (
    SELECT 'automatic' AS side, upc, brand, dlx, supslim, slim, generic, carton FROM enriched_products
    UNION ALL
    SELECT 'curated', upc, brand, dlx, supslim, slim, generic, carton FROM padded_curated
    QUALIFY line_no = min(line_no) OVER (PARTITION BY upc)
), spelled AS (
    SELECT side, upc,
           unnest(['brand', 'dlx', 'supslim', 'slim', 'generic', 'carton']) AS attribute,
           unnest([nullif(lower(trim(regexp_replace(brand, '[\s\v\x85\pZ]+', ' ', 'g'))), ''),
                   if(dlx > 0, '1', '0'), if(supslim > 0, '1', '0'), if(slim > 0, '1', '0'),
                   if(generic > 0, '1', '0'), if(carton > 0, '1', '0')]) AS value
    FROM sides
), sold AS (
    SELECT upc, count(*) AS n_lines, sum(row_revenue) AS revenue FROM measured_lines GROUP BY upc
)
SELECT upc, attribute, automatic.value AS automatic_value, curated.value AS curated_value,
       coalesce(n_lines, 0) AS n_lines, coalesce(revenue, 0) AS revenue
FROM spelled AS automatic
JOIN spelled AS curated USING (upc, attribute)
LEFT JOIN sold USING (upc)
WHERE automatic.side = 'automatic' AND curated.side = 'curated' AND automatic.value IS DISTINCT FROM curated.value
