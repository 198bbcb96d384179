-- Both panels on four-week months, thin markets included.
WITH dated AS (
    SELECT *, (week - min(week) OVER (PARTITION BY panel)) // 4 + 1 AS month_idx
    FROM (SELECT 'upc' AS panel, * FROM per_code_lines UNION ALL BY NAME SELECT 'pooled' AS panel, * FROM pooled_lines)
), totals AS (
    SELECT panel, store, month_idx, prod_id, prod_type, prod_type || '|' || prod_id AS prod_key,
           (month_idx - 1) // 13 + 1 AS year52, (month_idx - 1) % 13 + 1 AS m4, 'Y' || year52 || '-M' || m4 AS month_label,
           sum(pack_sales) AS total_packs, sum(row_revenue) AS total_rev, total_rev / total_packs AS avg_pack_price,
           sum(packs_per_item * pack_sales) / total_packs AS packs_per_item_wavg
    FROM dated
    GROUP BY panel, store, month_idx, prod_id, prod_type
), traits AS (
    SELECT panel, store, month_idx, prod_id,
           max(if(COLUMNS(['dlx', 'supslim', 'slim', 'value_line', 'premium', 'flavored', 'carton', 'generic',
                           'generic_automated', 'generic_hardcoded', 'cigarettes', 'cigar', 'snuff', 'loose_tobacco',
                           'on_sale']) > 0, 1, 0)),
           arg_min(COLUMNS(['tar_mean', 'nic_mean', 'co_mean', 'income', 'educ', 'hsizeavg', 'age9', 'age60', 'ethnic',
                            'nocar']), line_no),
           arg_min(custcount, line_no) AS custcount, arg_min(brand, line_no) AS brand,
           arg_min(brand_clean, line_no) AS brand_clean, arg_min(size_carton_pack, line_no) AS size_carton_pack
    FROM dated
    GROUP BY panel, store, month_idx, prod_id
), sizes AS (
    SELECT panel, month_idx, 1.5 * max(packs) AS market_size_month
    FROM (SELECT panel, month_idx, store, sum(total_packs) AS packs FROM totals GROUP BY ALL)
    GROUP BY ALL
)
SELECT totals.*, market_size_month, total_packs / market_size_month AS prod_mkt_share,
       traits.* EXCLUDE (panel, store, month_idx, prod_id)
FROM totals JOIN sizes USING (panel, month_idx) JOIN traits USING (panel, store, month_idx, prod_id)
