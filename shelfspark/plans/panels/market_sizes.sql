-- Totals, size and shares of each market of the per-code panel.
SELECT store, month_idx, count(*) AS n_products, sum(total_packs) AS store_packs, market_size_month,
       store_packs / market_size_month AS inside_share, 1 - inside_share AS outside_share,
       store_packs = max(store_packs) OVER (PARTITION BY month_idx) AS sets_size
FROM build_panel_upc
GROUP BY store, month_idx, market_size_month
