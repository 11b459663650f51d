-- uses: item_lag_profile
SELECT region, item, lag_days, correlation
FROM (
    SELECT *, row_number() OVER (PARTITION BY region, item ORDER BY round(correlation, 12) DESC, lag_days) AS rn
    FROM item_lag_profile
) AS ranked
WHERE rn = 1
