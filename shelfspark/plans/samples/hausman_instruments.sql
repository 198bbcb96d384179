-- Mean prices in other stores, each found by looking at those stores' rows directly.
WITH pooled AS (
    SELECT * FROM logit_sample WHERE panel = 'pooled'
), means AS (
    SELECT store, month_idx, prod_id,
           (SELECT avg(price) FROM pooled o WHERE o.store <> r.store AND o.prod_id = r.prod_id AND o.month_idx = r.month_idx)
               AS z_product_month,
           (SELECT avg(price) FROM pooled o WHERE o.store <> r.store AND o.prod_id = r.prod_id) AS z_product,
           (SELECT avg(price) FROM pooled o WHERE o.store <> r.store AND o.brand_key = r.brand_key AND o.month_idx = r.month_idx)
               AS z_brand_month
    FROM pooled r
)
SELECT *, coalesce(z_product_month, z_product, z_brand_month) AS z_haus FROM means
