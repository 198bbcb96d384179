-- The three most frequent brands.
SELECT frequency_rank, brand, share_pct, round(sum(share_pct) OVER (ORDER BY frequency_rank), 2) AS cumulative_pct,
       count(*) OVER () AS n_brands, (SELECT n_labelled FROM category_coverage) AS n_observations
FROM brand_frequency
QUALIFY frequency_rank <= 3
