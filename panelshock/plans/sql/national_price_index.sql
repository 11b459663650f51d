-- uses: price_silver
SELECT item, day, count(price) AS regions, avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price,
       stddev_pop(price) / nullif(avg(price), 0) AS dispersion
FROM price_silver
GROUP BY item, day
