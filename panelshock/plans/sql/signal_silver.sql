-- uses: daily_csv_scan, anchor_csv_scan
WITH merged AS (
    SELECT region, day, avg(signal_raw) AS signal_raw FROM daily_csv_scan WHERE day IS NOT NULL GROUP BY region, day
)
SELECT m.day, CAST(date_trunc('month', m.day) AS DATE) AS month, m.region, m.signal_raw, a.anchor,
       m.signal_raw * a.anchor / 100 AS signal
FROM merged m
LEFT JOIN anchor_csv_scan a ON a.region = m.region AND a.month = CAST(date_trunc('month', m.day) AS DATE)
