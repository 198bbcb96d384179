-- Valid lines of known products, with product and store attributes.
WITH products AS (
    SELECT * EXCLUDE (line_no) FROM padded_curated QUALIFY line_no = min(line_no) OVER (PARTITION BY upc)
)
SELECT *
FROM valid_sales_lines
JOIN products USING (upc)
LEFT JOIN (SELECT store, week, custcount FROM store_week_context) USING (store, week)
LEFT JOIN first_demographics USING (store)
