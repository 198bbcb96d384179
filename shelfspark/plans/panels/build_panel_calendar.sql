-- The per-code panel on calendar months.
WITH cells AS (
    SELECT store, date_trunc('month', week_end) AS first_day, prod_id,
           sum(pack_sales) AS total_packs, sum(row_revenue) AS total_rev,
           sum(packs_per_item * pack_sales) / sum(pack_sales) AS packs_per_item_wavg,
           arg_min(brand, line_no) AS brand, max(if(flavored > 0, 1, 0)) AS flavored, max(on_sale) AS on_sale
    FROM per_code_lines JOIN week_end_dates USING (week)
    WHERE week_end IS NOT NULL
    GROUP BY ALL
), markets AS (
    SELECT *, sum(total_packs) OVER (PARTITION BY store, first_day) AS store_packs FROM cells
)
SELECT store, date_diff('month', min(first_day) OVER (), first_day) + 1 AS month_idx, prod_id,
       year(first_day) AS cal_year, month(first_day) AS cal_month, strftime(first_day, '%Y-%m') AS month_label,
       total_packs, total_rev, total_rev / total_packs AS avg_pack_price, packs_per_item_wavg,
       1.5 * max(store_packs) OVER (PARTITION BY first_day) AS market_size_month,
       total_packs / market_size_month AS prod_mkt_share, brand, flavored, on_sale
FROM markets
