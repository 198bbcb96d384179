-- All curated rows with padded codes and without NaN.
WITH digits AS (
    SELECT *, regexp_extract(coalesce(upc, ''), '[0-9]+') AS code FROM upc_curated
)
SELECT * EXCLUDE (code) REPLACE (
    lpad(code, greatest(length(code), 11)::INT, '0') AS upc,
    if(isfinite(tar_mean), tar_mean, NULL) AS tar_mean,
    if(isfinite(nic_mean), nic_mean, NULL) AS nic_mean,
    if(isfinite(co_mean), co_mean, NULL) AS co_mean)
FROM digits
