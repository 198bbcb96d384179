-- A full rebuild of the panel, compared with the panel of the lines loaded before 2022.
WITH early AS (
    SELECT store, floor((week - 1) / 4)::BIGINT + 1 AS month_idx, prod_id,
           sum(pack_sales) FILTER (is_early) AS old_packs, bool_and(is_early) AS only_early
    FROM per_code_lines
    JOIN (SELECT line_no, epoch(loaded_at) < epoch(DATE '2022-01-01') AS is_early FROM movement) USING (line_no)
    GROUP BY ALL
), old_sizes AS (
    SELECT month_idx, 1.5 * max(packs) AS old_size
    FROM (SELECT month_idx, store, sum(old_packs) AS packs FROM early GROUP BY ALL)
    GROUP BY ALL
)
SELECT store, month_idx, prod_id,
       CASE WHEN old_packs IS NULL THEN 'inserted' WHEN NOT only_early THEN 'updated'
            WHEN abs(old_size / market_size_month - 1) > 1e-12 THEN 'reshared' ELSE 'kept' END AS action,
       old_packs, total_packs, total_rev, avg_pack_price, market_size_month, prod_mkt_share
FROM stream_panel_upc JOIN early USING (store, month_idx, prod_id) JOIN old_sizes USING (month_idx)
