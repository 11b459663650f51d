-- uses: region_daily
WITH r AS (
    SELECT region, CAST(year(day) AS INTEGER) AS year, shock_index, signal,
           row_number() OVER (PARTITION BY region, year(day) ORDER BY day) AS rn
    FROM region_daily
), lags AS (
    SELECT CAST(unnest(range(0, 31)) AS INTEGER) AS k
), pairs AS (
    SELECT a.region, a.year, lags.k, coalesce(a.shock_index, 0) AS x, coalesce(b.signal, 0) AS y
    FROM r a CROSS JOIN lags LEFT JOIN r b ON b.region = a.region AND b.year = a.year AND b.rn = a.rn + lags.k
), profile AS (
    SELECT region, year, k AS lag_days,
           coalesce(covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0), 0.0) AS correlation
    FROM pairs GROUP BY region, year, k
)
SELECT region, year, lag_days, correlation
FROM (
    SELECT *, row_number() OVER (PARTITION BY region, year ORDER BY round(correlation, 12) DESC, lag_days) AS rn
    FROM profile
) AS ranked
WHERE rn = 1
