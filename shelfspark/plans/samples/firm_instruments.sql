-- Price and rival instruments of the per-code sample, with generics owned by their manufacturer prefix.
WITH owned AS (
    SELECT *, if(brand_key = 'generic', coalesce(nullif(left(ltrim(prod_id, '0'), 5), ''), 'unk'), brand_key) AS firm_id
    FROM logit_sample
    WHERE panel = 'upc'
), priced AS (
    SELECT *, coalesce(
        (SELECT avg(price) FROM owned o WHERE o.store <> r.store AND o.prod_id = r.prod_id AND o.month_idx = r.month_idx),
        (SELECT avg(price) FROM owned o WHERE o.store <> r.store AND o.firm_id = r.firm_id AND o.month_idx = r.month_idx),
        (SELECT avg(price) FROM owned o WHERE o.store <> r.store AND o.prod_id = r.prod_id),
        (SELECT avg(price) FROM owned o WHERE o.store <> r.store AND o.nest = r.nest AND o.month_idx = r.month_idx)
    ) AS z_haus
    FROM owned r
), others AS (
    SELECT r.store, r.month_idx, r.prod_id, r.firm_id, r.z_haus, o.tar_mean, o.nic_mean, o.co_mean,
           (o.firm_id <> r.firm_id)::INT AS rival, (o.firm_id = r.firm_id AND o.prod_id <> r.prod_id)::INT AS own
    FROM priced r JOIN owned o USING (store, month_idx)
)
SELECT store, month_idx, prod_id, firm_id, z_haus,
       sum(rival * tar_mean) AS rival_tar, sum(own * tar_mean) AS own_tar,
       sum(rival * nic_mean) AS rival_nic, sum(own * nic_mean) AS own_nic,
       sum(rival * co_mean) AS rival_co, sum(own * co_mean) AS own_co,
       count(*) - 1 AS market_others, sum(rival)::BIGINT AS rival_count
FROM others
GROUP BY ALL
