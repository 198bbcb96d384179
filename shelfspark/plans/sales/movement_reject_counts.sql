-- Raw lines by the first rule that rejects them.
WITH judged AS (
    SELECT line_no,
           CASE WHEN ok IS DISTINCT FROM 1 THEN 'not_ok'
                WHEN move IS NULL OR move <= 0 THEN 'bad_move'
                WHEN price IS NULL OR price <= 0 THEN 'bad_price'
                WHEN upc NOT IN (SELECT upc FROM padded_curated) THEN 'unknown_upc'
                WHEN store IS NULL OR week IS NULL THEN 'missing_key'
                WHEN qty IS NULL OR qty < 0 THEN 'bad_qty'
                ELSE 'kept' END AS outcome
    FROM padded_movement
)
SELECT outcome, count(line_no) AS n_rows, count(line_no) / greatest(sum(count(line_no)) OVER (), 1) AS row_fraction
FROM unnest(['not_ok', 'bad_move', 'bad_price', 'unknown_upc', 'missing_key', 'bad_qty', 'kept']) outcomes(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
