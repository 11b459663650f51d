-- uses: daily_csv_scan, anchor_csv_scan
WITH days AS (
    SELECT region, CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT day) AS days
    FROM daily_csv_scan WHERE day IS NOT NULL GROUP BY ALL
)
SELECT coalesce(d.region, a.region) AS region, coalesce(d.month, a.month) AS month,
       CASE WHEN a.region IS NULL THEN 'no_anchor' ELSE 'no_days' END AS issue,
       coalesce(d.days, 0) AS days, a.anchor
FROM days d FULL OUTER JOIN anchor_csv_scan a ON a.region = d.region AND a.month = d.month
WHERE a.region IS NULL OR d.region IS NULL
