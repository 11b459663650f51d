-- uses: region_daily
SELECT day, shock_index, signal FROM region_daily WHERE region = (SELECT min(region) FROM region_daily)
