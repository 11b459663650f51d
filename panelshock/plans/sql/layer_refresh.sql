-- uses: price_silver, signal_silver, shock_panel, region_daily, lag_profile, best_lag, item_correlation, shock_summary
SELECT 'price_silver' AS layer, count(*) AS row_count FROM price_silver
UNION ALL SELECT 'signal_silver', count(*) FROM signal_silver
UNION ALL SELECT 'shock_panel', count(*) FROM shock_panel
UNION ALL SELECT 'region_daily', count(*) FROM region_daily
UNION ALL SELECT 'lag_profile', count(*) FROM lag_profile
UNION ALL SELECT 'best_lag', count(*) FROM best_lag
UNION ALL SELECT 'item_correlation', count(*) FROM item_correlation
UNION ALL SELECT 'shock_summary', count(*) FROM shock_summary
