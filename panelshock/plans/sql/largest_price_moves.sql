-- uses: shock_panel
SELECT CAST(row_number() OVER (ORDER BY abs(shock) DESC, region, item, day) AS INTEGER) AS rank, region, item, day, price, shock
FROM shock_panel
WHERE shock IS NOT NULL
ORDER BY abs(shock) DESC, region, item, day
LIMIT 20
