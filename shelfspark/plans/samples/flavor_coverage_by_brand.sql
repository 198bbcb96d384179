-- Each brand's fraction of flavored rows, reach and mean share.
SELECT panel, brand_key, count(*) AS n_obs, count(DISTINCT (store, month_idx)) AS n_markets,
       avg(flavored) AS frac_flavored, avg(share) AS avg_share,
       row_number() OVER (
           PARTITION BY panel ORDER BY round(frac_flavored, 12) DESC, round(avg_share, 12) DESC, brand_key
       )::INT AS exposure_rank
FROM logit_sample
GROUP BY panel, brand_key
