-- uses: region_daily
SELECT avg(shock_index) AS threshold, count(shock_index) AS region_days FROM region_daily
