-- Yields of the other products of a market, by whether they share the row's brand.
WITH others AS (
    SELECT r.store, r.month_idx, r.prod_id, o.tar_mean, o.nic_mean, o.co_mean,
           (o.brand_key <> r.brand_key)::INT AS rival, (o.brand_key = r.brand_key AND o.prod_id <> r.prod_id)::INT AS own
    FROM logit_sample r JOIN logit_sample o USING (panel, store, month_idx)
    WHERE panel = 'pooled'
)
SELECT store, month_idx, prod_id,
       sum(rival * tar_mean) AS rival_tar, sum(own * tar_mean) AS own_tar,
       sum(rival * nic_mean) AS rival_nic, sum(own * nic_mean) AS own_nic,
       sum(rival * co_mean) AS rival_co, sum(own * co_mean) AS own_co, sum(rival)::BIGINT AS rival_count
FROM others
GROUP BY ALL
