-- uses: price_silver, signal_silver
SELECT p.day, p.region, p.item, p.price,
       (p.price - lag(p.price) OVER w) / nullif(lag(p.price) OVER w, 0) AS shock,
       s.signal
FROM price_silver p
LEFT JOIN signal_silver s ON s.region = p.region AND s.day = p.day
WINDOW w AS (PARTITION BY p.region, p.item ORDER BY p.day)
