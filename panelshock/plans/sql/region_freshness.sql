-- uses: file_roles, kept_price_cells, daily_csv_scan
WITH arrivals AS (
    SELECT r.region, max(l.landed_at) AS last_landed_at
    FROM file_roles r JOIN landed_files l ON l.file_path = r.file_path
    WHERE r.role <> 'ignored' GROUP BY r.region
), p AS (SELECT region, max(day) AS last_price_day FROM kept_price_cells GROUP BY region),
s AS (SELECT region, max(day) AS last_signal_day FROM daily_csv_scan GROUP BY region)
SELECT a.region, p.last_price_day, s.last_signal_day, a.last_landed_at
FROM arrivals a LEFT JOIN p ON p.region = a.region LEFT JOIN s ON s.region = a.region
