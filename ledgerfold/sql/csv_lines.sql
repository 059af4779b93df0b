-- Every archived line with its unquoted cells, which are null if the line is badly quoted.
SELECT *,
       CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN [
           if(starts_with(cell, '"'), replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)
           FOR cell IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS cells
FROM (SELECT 'invoice_csv' AS source, * FROM invoice_csv UNION ALL SELECT 'tier_csv', * FROM tier_csv)
