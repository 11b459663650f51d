-- uses: region_daily
SELECT region, avg(shock_index) AS mean_abs_shock, max(shock_index) AS max_shock,
       CAST(count(*) FILTER (WHERE shock_index > (SELECT avg(shock_index) FROM region_daily)) AS BIGINT) AS shock_days
FROM region_daily
GROUP BY region
