-- Each brand's part of a sample's rows, packs and revenue.
SELECT panel, brand_key,
       count(*) AS n_obs, n_obs / sum(n_obs) OVER brands AS obs_share,
       sum(total_packs) AS sales_packs, sales_packs / sum(sales_packs) OVER brands AS packs_share,
       sum(total_rev) AS sales_rev, sales_rev / sum(sales_rev) OVER brands AS rev_share,
       sales_rev / sales_packs AS avg_price_per_pack,
       row_number() OVER (brands ORDER BY sales_packs DESC, round(sales_rev, 6) DESC, n_obs DESC, brand_key)::INT AS sales_rank
FROM logit_sample JOIN monthly_panels USING (panel, store, month_idx, prod_id)
GROUP BY panel, brand_key
WINDOW brands AS (PARTITION BY panel)
