-- uses: kept_price_cells
SELECT region, item, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS cell_days,
       count(DISTINCT day) FILTER (WHERE price IS NOT NULL) AS price_days
FROM kept_price_cells
GROUP BY region, item
