-- The pooled product of each retained line.
SELECT line_no, store, week, prod_type, prod_id, prod_type || '|' || prod_id AS prod_key,
       brand, brand_clean, cigarettes, pack_sales, row_revenue
FROM pooled_lines
