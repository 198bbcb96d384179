-- Labelled lines, and lines of other tobacco among those retained.
SELECT count(*) AS n_rows, count(*) FILTER (labelled) AS n_labelled, n_labelled / nullif(n_rows, 0) AS labelled_fraction,
       count(*) FILTER (labelled AND NOT excluded_brand) AS n_retained,
       count(*) FILTER (other_tobacco AND NOT excluded_brand) AS n_other_tobacco,
       n_other_tobacco / nullif(n_retained, 0) AS other_tobacco_fraction
FROM labelled_fact
