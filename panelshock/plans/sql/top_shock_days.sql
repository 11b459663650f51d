-- uses: region_daily
SELECT CAST(row_number() OVER (ORDER BY shock_index DESC, region, day) AS INTEGER) AS rank, region, day, shock_index, signal
FROM region_daily
WHERE shock_index IS NOT NULL
ORDER BY shock_index DESC, region, day
LIMIT 20
