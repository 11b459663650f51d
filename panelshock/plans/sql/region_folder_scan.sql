SELECT file_path, split_part(file_path, '/', 1) AS root, split_part(file_path, '/', 2) AS region,
       split_part(file_path, '/', 3) AS file_name
FROM landed_files
WHERE len(string_split(file_path, '/')) = 3 AND split_part(file_path, '/', 1) IN ('pihps', 'trends')
