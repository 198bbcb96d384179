-- The catalog enriched from the printed reports.
SELECT line_no, upc, brand, size, pack, tnco_key_level, tar_mean, nic_mean, co_mean
FROM enrichment_by_source
WHERE source = 'printed'
