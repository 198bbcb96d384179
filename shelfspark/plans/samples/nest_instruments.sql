-- Yields and numbers of the other products of a market, by whether they share the row's nest.
WITH others AS (
    SELECT r.store, r.month_idx, r.prod_id, r.nest, o.tar_mean, o.nic_mean, o.co_mean,
           (o.nest <> r.nest)::INT AS other, (o.nest = r.nest AND o.prod_id <> r.prod_id)::INT AS same
    FROM logit_sample r JOIN logit_sample o USING (panel, store, month_idx)
    WHERE panel = 'pooled'
)
SELECT store, month_idx, prod_id, nest,
       sum(same * tar_mean) AS same_tar, sum(other * tar_mean) AS other_tar,
       sum(same * nic_mean) AS same_nic, sum(other * nic_mean) AS other_nic,
       sum(same * co_mean) AS same_co, sum(other * co_mean) AS other_co,
       sum(same)::BIGINT AS same_count, sum(other)::BIGINT AS other_count
FROM others
GROUP BY ALL
