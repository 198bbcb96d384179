-- Packs and revenue of each line.
SELECT line_no, upc, store, week, packs_per_item, pack_sales, row_revenue, on_sale FROM measured_lines
