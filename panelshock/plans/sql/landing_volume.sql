SELECT CAST(landed_at AS DATE) AS landed_day, split_part(file_path, '/', 1) AS root,
       count(*) AS files, sum(size_bytes) AS bytes
FROM landed_files
GROUP BY CAST(landed_at AS DATE), split_part(file_path, '/', 1)
