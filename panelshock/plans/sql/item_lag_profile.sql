-- uses: shock_panel
WITH r AS (
    SELECT region, item, shock, signal, row_number() OVER (PARTITION BY region, item ORDER BY day) AS rn FROM shock_panel
), lags AS (
    SELECT CAST(unnest(range(0, 31)) AS INTEGER) AS k
), pairs AS (
    SELECT a.region, a.item, lags.k, coalesce(a.shock, 0) AS x, coalesce(b.signal, 0) AS y
    FROM r a CROSS JOIN lags LEFT JOIN r b ON b.region = a.region AND b.item = a.item AND b.rn = a.rn + lags.k
)
SELECT region, item, k AS lag_days,
       coalesce(covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0), 0.0) AS correlation
FROM pairs
GROUP BY region, item, k
