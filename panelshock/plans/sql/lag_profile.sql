-- uses: region_daily
-- Brute force: every row joined to the row k places later in its region.
WITH r AS (
    SELECT region, shock_index, signal, row_number() OVER (PARTITION BY region ORDER BY day) AS rn FROM region_daily
), lags AS (
    SELECT CAST(unnest(range(0, 31)) AS INTEGER) AS k
), pairs AS (
    SELECT a.region, lags.k, coalesce(a.shock_index, 0) AS x, coalesce(b.signal, 0) AS y
    FROM r a CROSS JOIN lags LEFT JOIN r b ON b.region = a.region AND b.rn = a.rn + lags.k
)
SELECT region, k AS lag_days,
       coalesce(covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0), 0.0) AS correlation
FROM pairs
GROUP BY region, k
