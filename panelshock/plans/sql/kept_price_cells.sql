-- Cells of kept series: kept workbooks, the ten allowed labels exactly, day labels that parse.
SELECT region, file_name, item, day, cell_text, price
FROM (
    SELECT
        split_part(file_path, '/', 2) AS region,
        split_part(file_path, '/', 3) AS file_name,
        item_label AS item,
        coalesce(
            CASE WHEN regexp_full_match(regexp_replace(day_label, '\s', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN CAST(try_strptime(regexp_replace(day_label, '\s', '', 'g'), '%d/%m/%Y') AS DATE) END,
            CASE WHEN regexp_full_match(regexp_replace(day_label, '\s', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(regexp_replace(day_label, '\s', '', 'g'), '%Y-%m-%d') AS DATE) END
        ) AS day,
        cell_text,
        CASE WHEN regexp_full_match(regexp_replace(replace(cell_text, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN CAST(regexp_replace(replace(cell_text, ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price
    FROM price_cells
    WHERE len(string_split(file_path, '/')) = 3
      AND split_part(file_path, '/', 1) = 'pihps'
      AND suffix(split_part(file_path, '/', 3), '.xlsx')
      AND NOT starts_with(split_part(file_path, '/', 3), '~$')
      AND item_label IN ('Beras', 'Daging Ayam', 'Daging Sapi', 'Telur Ayam', 'Bawang Merah',
                         'Bawang Putih', 'Cabai Merah', 'Cabai Rawit', 'Minyak Goreng', 'Gula Pasir')
) AS cells
WHERE day IS NOT NULL
