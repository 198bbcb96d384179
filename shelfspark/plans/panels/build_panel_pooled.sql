-- The pooled panel without its thin markets.
SELECT * EXCLUDE (panel) FROM monthly_panels WHERE panel = 'pooled' QUALIFY count(*) OVER (PARTITION BY store, month_idx) >= 3
