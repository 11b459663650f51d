-- uses: file_roles
WITH periods AS (
    SELECT file_path,
           min(coalesce(
               CASE WHEN regexp_full_match(regexp_replace(day_label, '\s', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN CAST(try_strptime(regexp_replace(day_label, '\s', '', 'g'), '%d/%m/%Y') AS DATE) END,
               CASE WHEN regexp_full_match(regexp_replace(day_label, '\s', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(try_strptime(regexp_replace(day_label, '\s', '', 'g'), '%Y-%m-%d') AS DATE) END)) AS first_day,
           max(coalesce(
               CASE WHEN regexp_full_match(regexp_replace(day_label, '\s', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN CAST(try_strptime(regexp_replace(day_label, '\s', '', 'g'), '%d/%m/%Y') AS DATE) END,
               CASE WHEN regexp_full_match(regexp_replace(day_label, '\s', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(try_strptime(regexp_replace(day_label, '\s', '', 'g'), '%Y-%m-%d') AS DATE) END)) AS last_day
    FROM price_cells GROUP BY file_path
    UNION ALL
    SELECT file_path,
           min(CASE WHEN regexp_full_match(trim(time_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(time_text), '%Y-%m-%d') AS DATE) END),
           max(CASE WHEN regexp_full_match(trim(time_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(time_text), '%Y-%m-%d') AS DATE) END)
    FROM trend_rows GROUP BY file_path
), files AS (
    SELECT r.file_path, r.region, r.role, p.first_day, p.last_day, l.landed_at
    FROM file_roles r JOIN landed_files l ON l.file_path = r.file_path JOIN periods p ON p.file_path = r.file_path
    WHERE r.role IN ('workbook', 'daily') AND p.first_day IS NOT NULL
), counted AS (
    SELECT f.file_path, f.region, f.role, f.first_day, f.last_day, f.landed_at,
           (SELECT count(*) FROM files g WHERE g.region = f.region AND g.role = f.role
                AND g.first_day > f.first_day AND g.landed_at < f.landed_at) AS overtaken_by
    FROM files f
)
SELECT * FROM counted WHERE overtaken_by > 0
