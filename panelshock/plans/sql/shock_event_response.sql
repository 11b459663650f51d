-- uses: region_daily
WITH r AS (
    SELECT region, shock_index, signal, row_number() OVER (PARTITION BY region ORDER BY day) AS rn FROM region_daily
), lags AS (
    SELECT CAST(unnest(range(0, 31)) AS INTEGER) AS k
), events AS (
    SELECT * FROM r WHERE shock_index > (SELECT avg(shock_index) FROM region_daily)
), after AS (
    SELECT e.region, lags.k, b.signal
    FROM events e CROSS JOIN lags LEFT JOIN r b ON b.region = e.region AND b.rn = e.rn + lags.k
), base AS (
    SELECT region, avg(signal) AS baseline FROM region_daily GROUP BY region
)
SELECT a.region, a.k AS lag_days, count(a.signal) AS events, avg(a.signal) AS mean_after, b.baseline,
       avg(a.signal) - b.baseline AS uplift
FROM after a JOIN base b ON b.region = a.region
GROUP BY a.region, a.k, b.baseline
