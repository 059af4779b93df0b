SELECT file_name, line_no, invoice_id, legal_entity, counter_party, rating, status, value,
       greatest(len(cells) - len(header), 0)::INTEGER AS surplus_cells
FROM ${csv_records}
WHERE source = 'invoice_csv' AND raw_line <> '' AND cells IS NOT NULL AND header IS NOT NULL
