-- uses: shock_panel
WITH regions AS (SELECT DISTINCT region FROM shock_panel), items AS (SELECT DISTINCT item FROM shock_panel),
complete AS (
    SELECT region, item, CASE WHEN signal IS NOT NULL THEN shock END AS x, CASE WHEN shock IS NOT NULL THEN signal END AS y
    FROM shock_panel
), c AS (
    SELECT region, item, covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0) AS r, count(x) AS n
    FROM complete GROUP BY region, item
)
SELECT g.region, i.item, coalesce(c.r, 0.0) AS correlation, coalesce(c.n, 0) AS pairs
FROM regions g CROSS JOIN items i LEFT JOIN c ON c.region = g.region AND c.item = i.item
