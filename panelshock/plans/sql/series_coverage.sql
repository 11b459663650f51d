-- uses: calendar_densify, price_silver
SELECT c.region, c.item, count(*) AS days, count(c.price) AS own_days,
       count(*) FILTER (WHERE c.price IS NULL AND p.price IS NOT NULL) AS filled_days,
       count(*) FILTER (WHERE c.price IS NULL AND p.price IS NULL) AS empty_days,
       CAST(count(*) FILTER (WHERE c.price IS NULL AND p.price IS NOT NULL) AS DOUBLE) / count(*) AS filled_share
FROM calendar_densify c
JOIN price_silver p ON p.region = c.region AND p.item = c.item AND p.day = c.day
GROUP BY c.region, c.item
