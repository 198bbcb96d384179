-- Complete rows of both panels with their logit utilities and nests.
WITH keyed AS (
    SELECT *, prod_mkt_share AS share, avg_pack_price AS price,
           if(coalesce(brand_clean, '') = '' OR generic_hardcoded = 1, 'generic', brand_clean) AS brand_key,
           if(brand_key = 'generic', 'generic', 'branded') AS nest,
           sum(prod_mkt_share) OVER market AS inside
    FROM monthly_panels
    WINDOW market AS (PARTITION BY panel, store, month_idx)
    QUALIFY panel = 'upc' OR count(*) OVER market >= 3
)
SELECT panel, store, month_idx, prod_id, brand_key, nest, share, price,
       least(greatest(1 - inside, 1e-12), 1 - 1e-12) AS s0, ln(share) - ln(s0) AS log_s,
       ln(share / sum(share) OVER (PARTITION BY panel, store, month_idx, nest)) AS ln_s_within,
       dlx, supslim, slim, value_line, premium, flavored, carton, generic_hardcoded, tar_mean, nic_mean, co_mean
FROM keyed
WHERE share > 0 AND inside < 1
QUALIFY price + tar_mean + nic_mean + co_mean IS NOT NULL
