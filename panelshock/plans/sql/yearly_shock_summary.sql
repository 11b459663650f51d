-- uses: region_daily
SELECT region, CAST(year(day) AS INTEGER) AS year, count(*) AS days, avg(shock_index) AS mean_abs_shock,
       max(shock_index) AS max_shock,
       count(*) FILTER (WHERE shock_index > (SELECT avg(shock_index) FROM region_daily)) AS shock_days
FROM region_daily
GROUP BY region, year(day)
