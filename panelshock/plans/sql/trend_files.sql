-- Rows of files exactly one folder below trends/, with region and file name.
SELECT split_part(file_path, '/', 2) AS region, split_part(file_path, '/', 3) AS file_name, time_text, value_text
FROM trend_rows
WHERE len(string_split(file_path, '/')) = 3 AND split_part(file_path, '/', 1) = 'trends'
