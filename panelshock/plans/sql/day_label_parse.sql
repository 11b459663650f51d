SELECT day_label,
       coalesce(
           CASE WHEN regexp_full_match(regexp_replace(day_label, '\s', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(regexp_replace(day_label, '\s', '', 'g'), '%d/%m/%Y') AS DATE) END,
           CASE WHEN regexp_full_match(regexp_replace(day_label, '\s', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(regexp_replace(day_label, '\s', '', 'g'), '%Y-%m-%d') AS DATE) END
       ) AS day
FROM (SELECT DISTINCT day_label FROM price_cells WHERE day_label IS NOT NULL) AS labels
