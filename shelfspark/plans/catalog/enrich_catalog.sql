-- The catalog enriched from the typed-in tests.
SELECT * EXCLUDE (source) FROM enrichment_by_source WHERE source = 'typed'
