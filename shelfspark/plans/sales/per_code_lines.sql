-- Cigarette lines with all attributes, each code being its own product.
SELECT * REPLACE (1 AS cigarettes,
                  if(generic_hardcoded > 0, 'Generic', brand) AS brand,
                  if(generic_hardcoded > 0, 'generic', brand_clean) AS brand_clean),
       'cigarette' AS prod_type, upc AS prod_id
FROM measured_lines l
WHERE l.brand <> '' OR l.cigarettes > 0 OR generic_hardcoded > 0
