SELECT cell_text,
       CASE WHEN regexp_full_match(regexp_replace(replace(cell_text, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(regexp_replace(replace(cell_text, ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price
FROM (SELECT DISTINCT cell_text FROM price_cells WHERE cell_text IS NOT NULL) AS texts
