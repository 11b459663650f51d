-- uses: region_daily
WITH idx AS (SELECT day, avg(shock_index) AS all_regions FROM region_daily GROUP BY day),
complete AS (
    SELECT r.region, r.shock_index AS x, i.all_regions AS y
    FROM region_daily r JOIN idx i ON i.day = r.day
    WHERE r.shock_index IS NOT NULL AND i.all_regions IS NOT NULL
)
SELECT g.region, count(c.x) AS days,
       coalesce(covar_pop(c.x, c.y) / nullif(stddev_pop(c.x) * stddev_pop(c.y), 0), 0.0) AS correlation
FROM (SELECT DISTINCT region FROM region_daily) g LEFT JOIN complete c ON c.region = g.region
GROUP BY g.region
