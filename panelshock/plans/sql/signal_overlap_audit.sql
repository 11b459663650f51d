-- uses: trend_files
WITH d AS (
    SELECT region, file_name,
           CASE WHEN regexp_full_match(trim(time_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trim(time_text), '%Y-%m-%d') AS DATE) END AS day,
           CASE WHEN regexp_full_match(trim(value_text), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(trim(value_text) AS DOUBLE) END AS v
    FROM trend_files
    WHERE suffix(file_name, '.csv') AND NOT contains(lower(file_name), 'anchor')
)
SELECT region, day, count(*) AS copies, count(DISTINCT file_name) AS files, count(DISTINCT v) AS distinct_values,
       min(v) AS low, max(v) AS high, avg(v) AS mean
FROM d
WHERE day IS NOT NULL
GROUP BY region, day
HAVING count(*) > 1
