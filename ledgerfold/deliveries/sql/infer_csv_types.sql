WITH header_cells AS (
    SELECT source, file_name, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS column_name
    FROM ${csv_lines}
    WHERE line_no = 1
),
data_cells AS (
    SELECT source, file_name, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS cell
    FROM ${csv_records}
    WHERE len(cells) = len(header)
),
parsed AS (
    SELECT *,
           if(regexp_full_match(cell, ' *[+-]?[0-9]+ *'), try_cast(cell AS BIGINT), NULL) AS as_integer,
           if(regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                  AND isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL) AS as_number
    FROM data_cells
    WHERE cell <> ''
)
SELECT source, file_name, column_no::INTEGER AS column_no, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN count(as_integer) = count(cell) THEN 'bigint'
            WHEN count(as_number) = count(cell) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS filled_cells
FROM header_cells LEFT JOIN parsed USING (source, file_name, column_no)
GROUP BY source, file_name, column_no, column_name
