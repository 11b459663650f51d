-- uses: shock_panel
WITH regions AS (SELECT DISTINCT region FROM shock_panel), items AS (SELECT DISTINCT item FROM shock_panel),
counts AS (SELECT region, item, count(*) AS n FROM shock_panel GROUP BY region, item)
SELECT g.region, i.item, coalesce(c.n, 0) AS panel_rows
FROM regions g CROSS JOIN items i LEFT JOIN counts c ON c.region = g.region AND c.item = i.item
