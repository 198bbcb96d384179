-- Where each measured line ends up on the way to the pooled panel.
WITH dated AS (
    SELECT *, (week - (SELECT min(week) FROM pooled_lines)) // 4 + 1 AS month_idx FROM measured_lines
), sorted AS (
    SELECT CASE WHEN NOT labelled THEN 'unlabelled' WHEN excluded_brand THEN 'excluded_brand'
                WHEN kept THEN 'in_panel' ELSE 'thin_market' END AS bucket, line_no, pack_sales, row_revenue
    FROM dated LEFT JOIN (SELECT DISTINCT store, month_idx, true AS kept FROM build_panel_pooled) USING (store, month_idx)
)
SELECT bucket, count(line_no) AS n_lines, coalesce(sum(pack_sales), 0) AS packs, coalesce(sum(row_revenue), 0) AS revenue,
       coalesce(revenue / nullif(sum(revenue) OVER (), 0), 0) AS revenue_fraction
FROM unnest(['unlabelled', 'excluded_brand', 'thin_market', 'in_panel']) buckets(bucket) LEFT JOIN sorted USING (bucket)
GROUP BY bucket
