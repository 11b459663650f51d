-- uses: region_daily
WITH r AS (
    SELECT region, shock_index, signal, row_number() OVER (PARTITION BY region ORDER BY day) AS rn FROM region_daily
), lags AS (
    SELECT CAST(unnest(range(0, 31)) AS INTEGER) AS k
), pairs AS (
    SELECT a.region, lags.k, a.shock_index AS x, b.signal AS y
    FROM r a CROSS JOIN lags LEFT JOIN r b ON b.region = a.region AND b.rn = a.rn + lags.k
), complete AS (
    SELECT region, k, CASE WHEN y IS NOT NULL THEN x END AS x, CASE WHEN x IS NOT NULL THEN y END AS y FROM pairs
)
SELECT region, k AS lag_days,
       coalesce(covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0), 0.0) AS correlation,
       count(x) AS pairs
FROM complete
GROUP BY region, k
