-- The per-code panel of all codes but the unbranded ones described as other tobacco or accessories.
WITH cigarette_lines AS (
    SELECT *, (week - min(week) OVER ()) // 4 + 1 AS month_idx,
           carton = 1 OR regexp_matches(size_carton_pack, '(?i)\b(10[\s\pZ]*(CT|PK)|CARTON)\b') AS is_carton
    FROM build_sales_fact_enriched
    WHERE store IS NOT NULL AND week IS NOT NULL AND qty > 0
      AND (brand IS NOT NULL OR generic = 1 OR NOT list_has_any(
          regexp_extract_all(upper(coalesce(descrip, '')), '[\pL\pN_]+'),
          ['CIGAR', 'CIGARS', 'CGR', 'CIGARILLO', 'CIGARILLOS', 'SNUFF', 'SNF', 'CHEW', 'PIPE', 'ROLLING', 'POUCH',
           'PAPERS', 'LIGHTER', 'LIGHTERS', 'MATCHES', 'CUTTER']))
), cells AS (
    SELECT store, month_idx, upc, sum(move * if(is_carton, 10, 1)) AS total_packs, sum(price * move / qty) AS total_rev,
           sum(total_packs) OVER (PARTITION BY store, month_idx) AS store_packs
    FROM cigarette_lines
    GROUP BY store, month_idx, upc
)
SELECT store, month_idx, upc AS prod_id, total_packs, total_rev, total_rev / total_packs AS avg_pack_price,
       1.5 * max(store_packs) OVER (PARTITION BY month_idx) AS market_size_month,
       total_packs / market_size_month AS prod_mkt_share,
       if(generic = 1, 'Generic', brand) AS brand,
       size, pack, menthol, dlx, special, supslim, slim, generic, carton, single, pack_kw,
       tar_mean, nic_mean, co_mean
FROM cells JOIN enriched_products USING (upc)
