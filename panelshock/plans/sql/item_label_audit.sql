-- uses: workbook_scan
WITH allowed(label) AS (
    VALUES ('Beras'), ('Daging Ayam'), ('Daging Sapi'), ('Telur Ayam'), ('Bawang Merah'),
           ('Bawang Putih'), ('Cabai Merah'), ('Cabai Rawit'), ('Minyak Goreng'), ('Gula Pasir')
), labels AS (
    SELECT item AS item_label, count(*) AS cells, count(DISTINCT region) AS regions FROM workbook_scan GROUP BY item
)
SELECT l.item_label, l.cells, l.regions,
       coalesce(l.item_label IN (SELECT label FROM allowed), false) AS kept,
       CASE WHEN NOT coalesce(l.item_label IN (SELECT label FROM allowed), false) THEN (
           SELECT min(a.label) FROM allowed a
           WHERE lower(a.label) = lower(regexp_replace(regexp_replace(l.item_label, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
       ) END AS near_label
FROM labels l
