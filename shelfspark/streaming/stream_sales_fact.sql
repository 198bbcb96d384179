-- The drained stream holds the batch fact.
SELECT line_no, upc, store, week, move, price, qty, brand, carton, flavored, generic_hardcoded, tar_mean, custcount, income
FROM build_sales_fact
