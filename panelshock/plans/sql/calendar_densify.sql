-- uses: kept_price_cells
WITH bounds AS (
    SELECT region, item, min(day) AS lo, max(day) AS hi FROM kept_price_cells GROUP BY region, item
), calendar AS (
    SELECT region, item, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
)
SELECT c.day, c.region, c.item, k.price
FROM calendar c LEFT JOIN kept_price_cells k ON k.region = c.region AND k.item = c.item AND k.day = c.day
