-- Markets by whether some, all or none of their products are flavored.
WITH markets AS (
    SELECT panel, avg(flavored) AS part FROM logit_sample GROUP BY panel, store, month_idx
)
SELECT panel, count(part) AS n_markets, count(*) FILTER (part > 0 AND part < 1) AS n_mixed,
       count(*) FILTER (part = 1) AS n_all_flavored, count(*) FILTER (part = 0) AS n_unflavored,
       n_mixed / nullif(n_markets, 0) AS mixed_fraction
FROM unnest(['pooled', 'upc']) panels(panel) LEFT JOIN markets USING (panel)
GROUP BY panel
