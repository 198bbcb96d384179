-- Labelled lines of retained brands, with all attributes and their pooled product.
SELECT * REPLACE (if(cigarettes > 0 OR generic_hardcoded > 0, 1, 0) AS cigarettes),
       CASE WHEN cigar > 0 THEN 'cigar' WHEN snuff > 0 THEN 'snuff' WHEN loose_tobacco > 0 THEN 'loose_tobacco'
            ELSE 'cigarette' END AS prod_type,
       CASE WHEN other_tobacco THEN prod_type WHEN brand <> '' THEN upc ELSE 'generic' END AS prod_id
FROM measured_lines
WHERE labelled AND NOT excluded_brand
