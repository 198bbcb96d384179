-- The pooled panel's cigarettes with ids, characteristics and instruments built on firms.
WITH products AS (
    SELECT store, month_idx, prod_id,
           if(coalesce(brand_clean, '') = '' OR generic + generic_automated + generic_hardcoded > 0,
              coalesce(nullif(left(ltrim(regexp_replace(prod_id, '\D', '', 'g'), '0'), 6), ''), 'unk'), brand_clean) AS firm_ids,
           prod_mkt_share AS shares, coalesce(avg_pack_price, 0) AS prices,
           value_line::DOUBLE AS value_line, premium::DOUBLE AS premium, coalesce(tar_mean, 0) AS tar_mean,
           coalesce(nic_mean, 0) AS nic_mean, coalesce(co_mean, 0) AS co_mean, flavored::DOUBLE AS flavored
    FROM build_panel_pooled
    WHERE prod_type = 'cigarette' AND prod_mkt_share > 0 AND prod_mkt_share < 0.999
    QUALIFY 1 - sum(prod_mkt_share) OVER (PARTITION BY store, month_idx) > 1e-6
), priced AS (
    SELECT *, coalesce(
        (SELECT avg(prices) FROM products o WHERE o.store <> r.store AND o.prod_id = r.prod_id AND o.month_idx = r.month_idx),
        (SELECT avg(prices) FROM products o WHERE o.store <> r.store AND o.prod_id = r.prod_id),
        (SELECT avg(prices) FROM products o WHERE o.store <> r.store AND o.firm_ids = r.firm_ids AND o.month_idx = r.month_idx)
    ) AS z_haus
    FROM products r
)
SELECT r.store || '_' || r.month_idx AS market_ids, r.prod_id AS product_ids, r.* EXCLUDE (store, month_idx, prod_id),
       coalesce(sum(o.tar_mean), 0) AS rival_tar, coalesce(sum(o.nic_mean), 0) AS rival_nic,
       coalesce(sum(o.co_mean), 0) AS rival_co, count(o.prod_id) AS rival_count
FROM priced r LEFT JOIN products o ON o.store = r.store AND o.month_idx = r.month_idx AND o.firm_ids <> r.firm_ids
GROUP BY ALL
