-- uses: kept_price_cells
SELECT region, item, day, count(*) AS cells, count(DISTINCT file_name) AS files,
       count(DISTINCT coalesce(CAST(price AS VARCHAR), 'NULL')) > 1 AS prices_differ
FROM kept_price_cells
GROUP BY region, item, day
HAVING count(*) > 1
