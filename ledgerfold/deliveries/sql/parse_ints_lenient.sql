SELECT file_name, line_no, cell_no::INTEGER AS cell_no,
       if(regexp_full_match(cell, ' *[+-]?[0-9]+ *'), try_cast(cell AS BIGINT), NULL) AS int_value,
       coalesce(int_value::VARCHAR, cell) AS cell_text
FROM (
    SELECT file_name, line_no, generate_subscripts(cells, 1) AS cell_no, unnest(cells) AS cell
    FROM ${csv_lines}
    WHERE source = 'invoice_csv' AND line_no > 1 AND raw_line <> ''
)
