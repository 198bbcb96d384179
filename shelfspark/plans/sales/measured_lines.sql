-- Fact rows with a store, a week and a bundle size, in packs and revenue.
SELECT *,
       if(carton = 1 OR regexp_matches(size_carton_pack, '(?i)(^|[^\pL\pN_])(10[\s\pZ]*(CT|PK)|CARTON)($|[^\pL\pN_])'),
          10, 1)::DOUBLE AS packs_per_item,
       move * packs_per_item AS pack_sales,
       price * move / qty AS row_revenue,
       if(upper(trim(sale)) IN ('Y', 'YES', 'T', 'TRUE')
          OR (try_cast(sale AS DOUBLE) > 0 AND isfinite(try_cast(sale AS DOUBLE))), 1, 0) AS on_sale
FROM labelled_fact
WHERE store IS NOT NULL AND week IS NOT NULL AND qty > 0
