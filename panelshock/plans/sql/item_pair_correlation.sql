-- uses: shock_panel
-- Brute force: every pair of items within a region, joined day by day.
WITH present AS (SELECT DISTINCT region, item FROM shock_panel),
item_pairs AS (
    SELECT a.region, a.item AS item_a, b.item AS item_b
    FROM present a JOIN present b ON a.region = b.region AND a.item < b.item
), both_days AS (
    SELECT p.region, p.item_a, p.item_b, sa.shock AS x, sb.shock AS y
    FROM item_pairs p
    JOIN shock_panel sa ON sa.region = p.region AND sa.item = p.item_a
    JOIN shock_panel sb ON sb.region = p.region AND sb.item = p.item_b AND sb.day = sa.day
    WHERE sa.shock IS NOT NULL AND sb.shock IS NOT NULL
)
SELECT p.region, p.item_a, p.item_b, count(d.x) AS days,
       coalesce(covar_pop(d.x, d.y) / nullif(stddev_pop(d.x) * stddev_pop(d.y), 0), 0.0) AS correlation
FROM item_pairs p
LEFT JOIN both_days d ON d.region = p.region AND d.item_a = p.item_a AND d.item_b = p.item_b
GROUP BY p.region, p.item_a, p.item_b
