-- Outcome, regressors and instruments less their market means, for rows with a price instrument.
WITH raw AS (
    SELECT store, month_idx, prod_id, log_s, price, dlx, supslim, slim, value_line, premium, flavored, carton,
           tar_mean, nic_mean, co_mean, z_haus, rival_tar, own_tar, rival_nic, own_nic, rival_co, own_co, rival_count
    FROM logit_sample
    JOIN hausman_instruments USING (store, month_idx, prod_id)
    JOIN rival_instruments USING (store, month_idx, prod_id)
    WHERE panel = 'pooled'
), demeaned AS (
    SELECT store, month_idx, prod_id,
           COLUMNS(* EXCLUDE (store, month_idx, prod_id))
               - avg(COLUMNS(* EXCLUDE (store, month_idx, prod_id))) OVER (PARTITION BY store, month_idx)
    FROM raw
)
SELECT * FROM demeaned WHERE z_haus IS NOT NULL
