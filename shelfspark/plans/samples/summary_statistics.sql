-- Moments and exact quartiles of each variable in each sample.
WITH numbers AS (
    UNPIVOT (SELECT * EXCLUDE (store, month_idx, prod_id, brand_key, nest, s0, log_s, ln_s_within) FROM logit_sample)
    ON COLUMNS(* EXCLUDE (panel)) INTO NAME variable VALUE x
)
SELECT panel, variable, variable NOT IN ('price', 'share', 'tar_mean', 'nic_mean', 'co_mean') AS is_dummy,
       count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM numbers
GROUP BY panel, variable
