-- uses: kept_price_cells
-- Every calendar day of each series, filled forward, then leading gaps backward.
WITH bounds AS (
    SELECT region, item, min(day) AS lo, max(day) AS hi FROM kept_price_cells GROUP BY region, item
), calendar AS (
    SELECT region, item, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
), joined AS (
    SELECT c.region, c.item, c.day, k.price
    FROM calendar c LEFT JOIN kept_price_cells k ON k.region = c.region AND k.item = c.item AND k.day = c.day
)
SELECT day, item,
       coalesce(
           last_value(price IGNORE NULLS) OVER (PARTITION BY region, item ORDER BY day
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(price IGNORE NULLS) OVER (PARTITION BY region, item ORDER BY day
                                                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
       ) AS price,
       region
FROM joined
