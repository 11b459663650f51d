-- uses: price_silver, signal_silver
SELECT 'price_silver' AS table_name, c.column_name, (SELECT count(*) FROM price_silver) AS row_count, c.nulls
FROM (
    SELECT 'day' AS column_name, count(*) FILTER (WHERE day IS NULL) AS nulls FROM price_silver
    UNION ALL SELECT 'item', count(*) FILTER (WHERE item IS NULL) FROM price_silver
    UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL) FROM price_silver
    UNION ALL SELECT 'region', count(*) FILTER (WHERE region IS NULL) FROM price_silver
) AS c
UNION ALL
SELECT 'signal_silver', c.column_name, (SELECT count(*) FROM signal_silver), c.nulls
FROM (
    SELECT 'day' AS column_name, count(*) FILTER (WHERE day IS NULL) AS nulls FROM signal_silver
    UNION ALL SELECT 'month', count(*) FILTER (WHERE month IS NULL) FROM signal_silver
    UNION ALL SELECT 'region', count(*) FILTER (WHERE region IS NULL) FROM signal_silver
    UNION ALL SELECT 'signal_raw', count(*) FILTER (WHERE signal_raw IS NULL) FROM signal_silver
    UNION ALL SELECT 'anchor', count(*) FILTER (WHERE anchor IS NULL) FROM signal_silver
    UNION ALL SELECT 'signal', count(*) FILTER (WHERE signal IS NULL) FROM signal_silver
) AS c
