-- Brute force: each version's values are computed from all files landed by its start.
WITH landed AS (
    SELECT file_path, min(landed_at) AS landed_at FROM landed_files GROUP BY file_path
), parsed AS (
    SELECT split_part(t.file_path, '/', 2) AS region, split_part(t.file_path, '/', 3) AS file_name, l.landed_at,
           CASE WHEN regexp_full_match(trim(time_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trim(time_text), '%Y-%m-%d') AS DATE) END AS day,
           CASE WHEN regexp_full_match(trim(value_text), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(value_text) AS DOUBLE) END AS value
    FROM trend_rows t JOIN landed l ON l.file_path = t.file_path
    WHERE len(string_split(t.file_path, '/')) = 3 AND split_part(t.file_path, '/', 1) = 'trends'
), daily AS (
    SELECT region, day, value, landed_at FROM parsed
    WHERE suffix(file_name, '.csv') AND NOT contains(lower(file_name), 'anchor') AND day IS NOT NULL
), anchors AS (
    SELECT region, CAST(date_trunc('month', day) AS DATE) AS month, value AS anchor, landed_at FROM parsed
    WHERE file_name = 'anchor_' || region || '.csv' AND day IS NOT NULL
), starts AS (
    SELECT region, day, landed_at AS valid_from FROM daily
    UNION
    SELECT d.region, d.day, a.landed_at
    FROM (SELECT region, day, min(landed_at) AS first_at FROM daily GROUP BY region, day) d
    JOIN anchors a ON a.region = d.region AND a.month = date_trunc('month', d.day) AND a.landed_at > d.first_at
), valued AS (
    SELECT s.region, s.day, s.valid_from, avg(d.value) AS signal_raw
    FROM starts s JOIN daily d ON d.region = s.region AND d.day = s.day AND d.landed_at <= s.valid_from
    GROUP BY ALL
)
SELECT v.region, v.day, v.valid_from, lead(v.valid_from) OVER (PARTITION BY v.region, v.day ORDER BY v.valid_from) AS valid_to,
       v.signal_raw, a.anchor, v.signal_raw * a.anchor / 100 AS signal
FROM valued v
LEFT JOIN anchors a ON a.region = v.region AND a.month = date_trunc('month', v.day) AND a.landed_at <= v.valid_from
