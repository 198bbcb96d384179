-- Each store's first demographic row, without NaN.
SELECT store, if(isfinite(COLUMNS(* EXCLUDE (line_no, store))), COLUMNS(* EXCLUDE (line_no, store)), NULL)
FROM store_demographics
QUALIFY line_no = min(line_no) OVER (PARTITION BY store)
