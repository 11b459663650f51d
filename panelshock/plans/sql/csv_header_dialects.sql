WITH h AS (
    SELECT file_path, header_line,
           regexp_extract_all(',' || header_line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw_fields
    FROM landed_files
    WHERE suffix(file_path, '.csv')
), u AS (
    SELECT file_path, header_line, len(raw_fields) AS n,
           list_transform(raw_fields, lambda f: CASE WHEN starts_with(f, '"') AND suffix(f, '"') AND length(f) >= 2
                                                THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
    FROM h
), d AS (
    SELECT file_path, header_line, n, fields,
           CASE WHEN header_line IS NULL THEN 'other' WHEN n = 1 THEN 'wrapped' WHEN n = 2 THEN 'plain' ELSE 'other' END AS dialect
    FROM u
), nm AS (
    SELECT file_path, header_line, n, dialect,
           list_transform(CASE WHEN dialect = 'wrapped' THEN string_split(fields[1], ',') ELSE fields END,
                          lambda s: replace(regexp_replace(s, '^\s+|\s+$', '', 'g'), '"', '')) AS names
    FROM d
)
SELECT file_path,
       CASE WHEN header_line IS NOT NULL THEN CAST(n AS INTEGER) END AS fields,
       dialect,
       CASE WHEN header_line IS NOT NULL THEN names END AS names,
       coalesce(header_line IS NOT NULL AND names = ['Time', 'bansos'], false) AS valid
FROM nm
