-- Products per market and summed shares of both panels.
WITH markets AS (
    SELECT panel, count(*)::DOUBLE AS n, sum(prod_mkt_share) AS inside FROM monthly_panels GROUP BY panel, store, month_idx
)
SELECT panel, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_markets, count(*) FILTER (n < 3) AS n_thin_markets,
       avg(n) AS products_mean, stddev_samp(n) AS products_std, min(n) AS products_min,
       quantile_cont(n, 0.25) AS products_p25, quantile_cont(n, 0.5) AS products_p50, quantile_cont(n, 0.75) AS products_p75,
       max(n) AS products_max, avg(inside) AS share_sum_mean, max(inside) AS share_sum_max
FROM unnest(['pooled', 'upc']) panels(panel) LEFT JOIN markets USING (panel)
GROUP BY panel
