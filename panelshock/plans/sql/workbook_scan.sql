SELECT split_part(file_path, '/', 2) AS region, split_part(file_path, '/', 3) AS file_name, row_no, col_no,
       item_label AS item, day_label AS day_text, cell_text AS price_text
FROM price_cells
WHERE len(string_split(file_path, '/')) = 3
  AND split_part(file_path, '/', 1) = 'pihps'
  AND suffix(split_part(file_path, '/', 3), '.xlsx')
  AND NOT starts_with(split_part(file_path, '/', 3), '~$')
