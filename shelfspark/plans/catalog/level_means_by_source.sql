-- Mean yields at three levels for each source of tests.
SELECT source, ['brand+size+pack', 'brand+size', 'brand'][1 + grouping(t.size) + grouping(t.pack)] AS key_level,
       brand, coalesce(t.size, 'ALL') AS size, coalesce(t.pack, 'ALL') AS pack,
       count(*) AS n_rows, avg(tar) AS tar_mean, avg(nic) AS nic_mean, avg(co) AS co_mean
FROM laboratory_tests t
WHERE brand <> '' AND coalesce(tar, nic, co) IS NOT NULL
GROUP BY source, brand, ROLLUP (t.size, t.pack)
