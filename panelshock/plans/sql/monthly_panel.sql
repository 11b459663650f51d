-- uses: region_daily
SELECT region, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS days,
       avg(shock_index) AS mean_shock_index,
       count(*) FILTER (WHERE shock_index > (SELECT avg(shock_index) FROM region_daily)) AS shock_days,
       avg(signal) AS mean_signal, count(signal) AS signal_days
FROM region_daily
GROUP BY region, date_trunc('month', day)
