WITH f AS (
    SELECT file_path,
           len(string_split(file_path, '/')) = 3 AS two_level,
           split_part(file_path, '/', 1) AS root,
           split_part(file_path, '/', 2) AS folder,
           split_part(file_path, '/', 3) AS name
    FROM landed_files
), r AS (
    SELECT file_path, folder,
           CASE
               WHEN two_level AND root = 'pihps' AND suffix(name, '.xlsx') AND NOT starts_with(name, '~$') THEN 'workbook'
               WHEN two_level AND root = 'trends' AND name = 'anchor_' || folder || '.csv' THEN 'anchor'
               WHEN two_level AND root = 'trends' AND suffix(name, '.csv') AND NOT contains(lower(name), 'anchor') THEN 'daily'
               ELSE 'ignored'
           END AS role
    FROM f
)
SELECT file_path, role, CASE WHEN role <> 'ignored' THEN folder END AS region FROM r
