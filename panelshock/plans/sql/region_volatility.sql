-- uses: region_daily
SELECT region, count(shock_index) AS days,
       CASE WHEN count(shock_index) >= 2 THEN stddev_samp(shock_index) END AS stddev_shock,
       CASE WHEN count(shock_index) > 0 THEN CAST(count(*) FILTER (WHERE shock_index > 0) AS DOUBLE) / count(shock_index) END AS moving_share
FROM region_daily
GROUP BY region
