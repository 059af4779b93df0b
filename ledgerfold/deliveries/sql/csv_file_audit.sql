WITH lines AS (
    SELECT *, coalesce(max(cells) FILTER (line_no = 1) OVER (PARTITION BY file_name), []) AS header
    FROM ${csv_lines}
    WHERE source = 'invoice_csv'
),
files AS (
    SELECT file_name, header,
           count(*) FILTER (line_no > 1 AND raw_line = '') AS empty_lines,
           count(*) FILTER (line_no > 1 AND cells IS NULL) AS malformed_lines,
           count(*) FILTER (line_no > 1 AND raw_line <> '' AND len(cells) < len(header)) AS short_lines,
           count(*) FILTER (line_no > 1 AND raw_line <> '' AND len(cells) > len(header)) AS long_lines,
           count(*) FILTER (line_no > 1 AND raw_line <> '' AND len(cells) = len(header)) AS good_lines,
           list(raw_line ORDER BY line_no) AS content
    FROM lines
    GROUP BY file_name, header
)
SELECT file_name,
       coalesce(array_to_string([
           name FOR name IN ['invoice_id', 'legal_entity', 'counter_party', 'rating', 'status', 'value']
           IF NOT list_contains(header, name)
       ], ','), '') AS missing_columns,
       empty_lines, malformed_lines, short_lines, long_lines, good_lines,
       nullif(min(file_name) OVER (PARTITION BY content), file_name) AS copy_of
FROM files
