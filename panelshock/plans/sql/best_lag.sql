-- uses: lag_profile
SELECT region, lag_days, correlation
FROM (
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY round(correlation, 12) DESC, lag_days) AS rn
    FROM lag_profile
) AS ranked
WHERE rn = 1
