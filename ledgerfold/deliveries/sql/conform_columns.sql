WITH records AS (
    SELECT *, ['invoice_id', 'legal_entity', 'counter_party', 'tier', 'rating', 'status', 'value'] AS listed
    FROM ${csv_records}
    WHERE source = 'invoice_csv' AND len(cells) = len(header)
)
SELECT file_name, line_no,
       array_to_string([
           if(regexp_matches(cell, '[",\r\n]'), '"' || replace(cell, '"', '""') || '"', coalesce(cell, ''))
           FOR cell IN [invoice_id, legal_entity, counter_party, tier, rating, status, value]
       ], ',') AS csv_line,
       len([name FOR name IN listed IF NOT list_contains(header, name)])::INTEGER AS filled_columns,
       len([name FOR name IN header IF NOT list_contains(listed, name)])::INTEGER AS dropped_columns
FROM records
