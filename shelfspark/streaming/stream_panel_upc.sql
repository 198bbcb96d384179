-- The per-code panel with months counted from week 1.
WITH cells AS (
    SELECT store, floor((week - 1) / 4)::BIGINT + 1 AS month_idx, prod_id,
           sum(pack_sales) AS total_packs, sum(row_revenue) AS total_rev,
           sum(row_revenue) / sum(pack_sales) AS avg_pack_price, max(on_sale) AS on_sale
    FROM per_code_lines
    GROUP BY ALL
), markets AS (
    SELECT *, sum(total_packs) OVER (PARTITION BY store, month_idx) AS store_packs FROM cells
)
SELECT * EXCLUDE (store_packs), 1.5 * max(store_packs) OVER (PARTITION BY month_idx) AS market_size_month,
       total_packs / market_size_month AS prod_mkt_share
FROM markets
