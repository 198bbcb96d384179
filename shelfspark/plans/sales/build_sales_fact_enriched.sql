-- The sales fact on the enriched catalog, with unit prices.
SELECT * EXCLUDE (poverty, zone)
FROM (SELECT * EXCLUDE (quantity), if(qty > 0, price / qty, price) AS unit_price, quantity FROM valid_sales_lines)
JOIN enriched_products USING (upc)
LEFT JOIN (SELECT store, week, custcount FROM store_week_context) USING (store, week)
LEFT JOIN first_demographics USING (store)
