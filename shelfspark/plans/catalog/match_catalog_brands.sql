-- The brand found in each description.
SELECT line_no, upc, brand FROM enrich_catalog
