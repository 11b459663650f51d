-- uses: item_correlation
SELECT CAST(row_number() OVER (ORDER BY correlation DESC, region, item) AS INTEGER) AS rank, region, item, correlation
FROM item_correlation
ORDER BY correlation DESC, region, item
LIMIT 20
