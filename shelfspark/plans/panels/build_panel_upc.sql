-- The panel with one product per code.
SELECT * EXCLUDE (panel, cigar, snuff, loose_tobacco) FROM monthly_panels WHERE panel = 'upc'
