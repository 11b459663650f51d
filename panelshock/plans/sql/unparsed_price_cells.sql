-- uses: kept_price_cells
SELECT region, file_name, item, day, cell_text
FROM kept_price_cells
WHERE cell_text IS NOT NULL AND regexp_replace(cell_text, '^\s+|\s+$', '', 'g') <> '' AND price IS NULL
