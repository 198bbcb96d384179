-- Labelled lines per spelling of a brand.
SELECT brand, count(*) AS n_rows, round_even(10000 * count(*) / sum(count(*)) OVER (), 0) / 100 AS share_pct,
       row_number() OVER (ORDER BY count(*) DESC, brand)::INT AS frequency_rank
FROM labelled_fact
WHERE labelled AND brand IS NOT NULL
GROUP BY brand
