-- Mean yields of the typed-in tests.
SELECT * EXCLUDE (source) FROM level_means_by_source WHERE source = 'typed'
