-- uses: calendar_densify
SELECT day, region, item,
       last_value(price IGNORE NULLS) OVER (PARTITION BY region, item ORDER BY day
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
FROM calendar_densify
