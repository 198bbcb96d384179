-- All scanner lines with padded codes and without NaN.
WITH digits AS (
    SELECT *, regexp_extract(coalesce(upc, ''), '[0-9]+') AS code FROM movement
)
SELECT line_no, lpad(code, greatest(length(code), 11)::INT, '0') AS upc, store, week,
       if(isfinite(move), move, NULL) AS move, if(isfinite(price), price, NULL) AS price,
       if(isfinite(qty), qty, NULL) AS qty, if(isfinite(profit), profit, NULL) AS profit, sale, ok, loaded_at
FROM digits
