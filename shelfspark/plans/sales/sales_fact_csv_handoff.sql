-- The fact as it comes back from CSV, where empty text and NA mean null.
SELECT line_no, upc, store, week, move, price, qty, profit,
       nullif(nullif(sale, ''), 'NA') AS sale,
       nullif(nullif(brand, ''), 'NA') AS brand,
       nullif(nullif(size_carton_pack, ''), 'NA') AS size_carton_pack,
       carton, generic_hardcoded, tar_mean, custcount, income
FROM build_sales_fact
