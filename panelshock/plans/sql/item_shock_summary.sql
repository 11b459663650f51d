-- uses: shock_panel
SELECT region, item, avg(abs(shock)) AS mean_abs_shock, max(abs(shock)) AS max_abs_shock,
       count(*) FILTER (WHERE shock > 0) AS up_days, count(*) FILTER (WHERE shock < 0) AS down_days,
       count(*) FILTER (WHERE shock = 0) AS flat_days
FROM shock_panel
GROUP BY region, item
