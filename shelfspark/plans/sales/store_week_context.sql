-- The first traffic row of each store and week, with the store's demographics.
WITH weeks AS (
    SELECT store, week, line_no, if(isfinite(custcount), custcount, NULL) AS custcount, count(*) OVER copies - 1 AS n_discarded
    FROM store_traffic
    WHERE store IS NOT NULL AND week IS NOT NULL
    WINDOW copies AS (PARTITION BY store, week)
    QUALIFY line_no = min(line_no) OVER copies
)
SELECT weeks.*, d.store IS NOT NULL AS has_demographics, d.* EXCLUDE (store)
FROM weeks LEFT JOIN first_demographics d ON d.store = weeks.store
