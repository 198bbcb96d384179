-- Lines per day of loading, by what is wrong with them.
WITH loaded AS (
    SELECT make_timestamp(epoch_us(loaded_at))::DATE AS load_date, load_date - week_end AS delay,
           (ok = 1 AND move > 0 AND price > 0) IS TRUE AS valid, upc IN (SELECT upc FROM padded_curated) AS known
    FROM padded_movement LEFT JOIN week_end_dates USING (week)
)
SELECT load_date, count(*) AS n_rows, count(*) FILTER (NOT valid) AS n_invalid,
       count(*) FILTER (valid AND NOT known) AS n_unknown_upc, count(*) FILTER (delay IS NULL) AS n_undated,
       count(*) FILTER (delay > 7) AS n_late, max(delay)::INT AS max_delay_days
FROM loaded
GROUP BY load_date
