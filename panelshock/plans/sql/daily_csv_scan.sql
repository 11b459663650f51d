-- uses: trend_files
SELECT region,
       CASE WHEN regexp_full_match(trim(time_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(trim(time_text), '%Y-%m-%d') AS DATE) END AS day,
       CASE WHEN regexp_full_match(trim(value_text), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(trim(value_text) AS DOUBLE) END AS signal_raw
FROM trend_files
WHERE suffix(file_name, '.csv') AND NOT contains(lower(file_name), 'anchor')
