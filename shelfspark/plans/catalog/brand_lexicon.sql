-- The ranked brand names of the typed-in tests.
SELECT * EXCLUDE (source) FROM lexicon_by_source WHERE source = 'typed'
