-- uses: region_daily, best_lag
SELECT d.region, d.day AS shock_day, d.shock_index, CAST(d.day + b.lag_days AS DATE) AS expected_day, b.lag_days, b.correlation
FROM region_daily d JOIN best_lag b ON b.region = d.region
WHERE round(b.correlation, 12) > 0
  AND d.shock_index > (SELECT avg(shock_index) FROM region_daily)
  AND d.day + b.lag_days > (SELECT max(s.day) FROM region_daily s WHERE s.region = d.region AND s.signal IS NOT NULL)
