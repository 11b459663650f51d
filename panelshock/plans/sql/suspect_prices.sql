-- uses: kept_price_cells
-- Neighbours looked up price by price; the panel built once as given and once without suspects.
WITH own AS (
    SELECT region, item, day, price FROM kept_price_cells WHERE price IS NOT NULL
), neighbours AS (
    SELECT o.*,
           (SELECT arg_max(p.price, p.day) FROM own p WHERE p.region = o.region AND p.item = o.item AND p.day < o.day) AS previous_price,
           (SELECT arg_min(p.price, p.day) FROM own p WHERE p.region = o.region AND p.item = o.item AND p.day > o.day) AS next_price
    FROM own o
), suspects AS (
    SELECT * FROM neighbours
    WHERE (price > 2 * previous_price AND price > 2 * next_price) OR (price < previous_price / 2 AND price < next_price / 2)
), variants AS (
    SELECT k.region, k.item, k.day, k.price, false AS clean FROM kept_price_cells k
    UNION ALL
    SELECT k.region, k.item, k.day, CASE WHEN s.day IS NULL THEN k.price END, true
    FROM kept_price_cells k LEFT JOIN suspects s ON s.region = k.region AND s.item = k.item AND s.day = k.day
), calendar AS (
    SELECT region, item, clean, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM variants GROUP BY region, item, clean
), filled AS (
    SELECT c.region, c.item, c.clean, c.day,
           coalesce(last_value(v.price IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(v.price IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS price
    FROM calendar c LEFT JOIN variants v ON v.region = c.region AND v.item = c.item AND v.day = c.day AND v.clean = c.clean
    WINDOW w AS (PARTITION BY c.region, c.item, c.clean ORDER BY c.day)
), shocks AS (
    SELECT region, day, clean, abs((price - lag(price) OVER w) / nullif(lag(price) OVER w, 0)) AS shock
    FROM filled WINDOW w AS (PARTITION BY region, item, clean ORDER BY day)
), daily AS (
    SELECT region, day, avg(shock) FILTER (WHERE NOT clean) AS shock_index, avg(shock) FILTER (WHERE clean) AS clean_index
    FROM shocks GROUP BY region, day
)
SELECT s.region, s.item, s.day, s.price, s.previous_price, s.next_price, d.shock_index, d.clean_index
FROM suspects s JOIN daily d ON d.region = s.region AND d.day = s.day
