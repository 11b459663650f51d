-- uses: trend_files
SELECT region, month, anchor
FROM (
    SELECT region,
           CASE WHEN regexp_full_match(trim(time_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(date_trunc('month', try_strptime(trim(time_text), '%Y-%m-%d')) AS DATE) END AS month,
           CASE WHEN regexp_full_match(trim(value_text), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(trim(value_text) AS DOUBLE) END AS anchor
    FROM trend_files
    WHERE file_name = 'anchor_' || region || '.csv'
) AS a
WHERE month IS NOT NULL
