-- uses: monthly_panel
WITH complete AS (
    SELECT region, mean_shock_index AS x, mean_signal AS y FROM monthly_panel
    WHERE mean_shock_index IS NOT NULL AND mean_signal IS NOT NULL
)
SELECT r.region, count(c.x) AS months,
       coalesce(covar_pop(c.x, c.y) / nullif(stddev_pop(c.x) * stddev_pop(c.y), 0), 0.0) AS correlation
FROM (SELECT DISTINCT region FROM monthly_panel) r LEFT JOIN complete c ON c.region = r.region
GROUP BY r.region
