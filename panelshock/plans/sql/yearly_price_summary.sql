-- uses: calendar_densify, price_silver
SELECT c.region, c.item, CAST(year(c.day) AS INTEGER) AS year, count(*) AS days, count(c.price) AS own_days,
       avg(p.price) AS mean_price, min(p.price) AS min_price, max(p.price) AS max_price
FROM calendar_densify c
JOIN price_silver p ON p.region = c.region AND p.item = c.item AND p.day = c.day
GROUP BY c.region, c.item, year(c.day)
