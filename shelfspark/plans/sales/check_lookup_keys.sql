-- Repeated and conflicting keys of the three lookups.
WITH traffic AS (
    SELECT store, week, if(isfinite(custcount), custcount, NULL) AS custcount FROM store_traffic
), stores AS (
    SELECT store, if(isfinite(COLUMNS(* EXCLUDE (line_no, store))), COLUMNS(* EXCLUDE (line_no, store)), NULL)
    FROM store_demographics
), entries AS (
    SELECT 'upc_curated' AS lookup, upc AS id, hash(r) AS content FROM (SELECT * EXCLUDE (line_no) FROM padded_curated) r
    UNION ALL SELECT 'store_traffic', store || '/' || week, hash(r) FROM traffic r
    UNION ALL SELECT 'store_demographics', store::VARCHAR, hash(r) FROM stores r
), ids AS (
    SELECT lookup, id, count(*) AS copies, count(DISTINCT content) AS variants FROM entries GROUP BY ALL
)
SELECT lookup, coalesce(sum(copies), 0)::BIGINT AS n_rows,
       coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT AS n_null_key,
       count(id) AS n_keys, count(id) FILTER (copies > 1) AS n_repeated, count(id) FILTER (variants > 1) AS n_conflicting,
       coalesce(max(copies) FILTER (id IS NOT NULL), 0) AS max_rows_per_key, n_repeated = 0 AS many_to_one
FROM unnest(['upc_curated', 'store_traffic', 'store_demographics']) lookups(lookup)
LEFT JOIN ids USING (lookup)
GROUP BY lookup
