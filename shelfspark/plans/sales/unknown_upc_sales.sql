-- Valid sales of codes that the curated catalog lacks.
WITH lost AS (
    SELECT upc, count(*) AS n_rows, count(DISTINCT store) AS n_stores, sum(move) AS units,
           min(week) AS first_week, max(week) AS last_week
    FROM valid_sales_lines ANTI JOIN padded_curated USING (upc)
    GROUP BY upc
)
SELECT lost.*, p.upc IS NOT NULL AS in_catalog, descrip FROM lost LEFT JOIN enriched_products p ON p.upc = lost.upc
