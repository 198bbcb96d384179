-- Sales per store and week beside the first customer count.
SELECT store, week, count(*) AS n_lines, sum(pack_sales) AS packs, sum(row_revenue) AS revenue, custcount,
       if(custcount > 0, packs / custcount, NULL) AS packs_per_customer
FROM measured_lines
GROUP BY store, week, custcount
