SELECT invoice_id,
       array_to_string([
           if(regexp_matches(cell, '[",\r\n]'), '"' || replace(cell, '"', '""') || '"', coalesce(cell, ''))
           FOR cell IN [invoice_id::VARCHAR, legal_entity, counter_party, rating::VARCHAR, status, value::VARCHAR]
       ], ',') AS csv_line,
       array_to_string([
           '"' || replace(coalesce(cell, ''), '"', '""') || '"'
           FOR cell IN [counter_party, legal_entity, value::VARCHAR]
       ], ';') AS quoted_line
FROM invoices
