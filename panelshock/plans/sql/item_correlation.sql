-- uses: shock_panel
WITH regions AS (SELECT DISTINCT region FROM shock_panel),
items AS (SELECT DISTINCT item FROM shock_panel),
c AS (
    SELECT region, item,
           covar_pop(coalesce(shock, 0), coalesce(signal, 0))
             / nullif(stddev_pop(coalesce(shock, 0)) * stddev_pop(coalesce(signal, 0)), 0) AS r
    FROM shock_panel GROUP BY region, item
)
SELECT g.region, i.item, coalesce(c.r, 0.0) AS correlation
FROM regions g CROSS JOIN items i LEFT JOIN c ON c.region = g.region AND c.item = i.item
