-- uses: signal_silver
SELECT region, min(day) AS first_day, max(day) AS last_day, count(*) AS days_present,
       CAST(date_diff('day', min(day), max(day)) + 1 - count(*) AS BIGINT) AS days_missing,
       count(*) FILTER (WHERE signal IS NULL) AS null_signal_days,
       count(*) FILTER (WHERE anchor = 0) AS zero_anchor_days
FROM signal_silver
GROUP BY region
