-- uses: region_daily
SELECT CAST(row_number() OVER (ORDER BY region, day) AS INTEGER) AS rank, day, region, shock_index, signal
FROM region_daily
ORDER BY region, day
LIMIT 20
