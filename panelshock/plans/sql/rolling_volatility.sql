-- uses: shock_panel
SELECT day, region, item,
       CASE WHEN count(shock) OVER w >= 2 THEN stddev_samp(shock) OVER w END AS volatility
FROM shock_panel
WINDOW w AS (PARTITION BY region, item ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
