-- Every archived record after line 1, with its header and its cells by name.
WITH lines AS ${csv_lines},
records AS (
    SELECT lines.*, header
    FROM lines
    LEFT JOIN (SELECT source, file_name, cells AS header FROM lines WHERE line_no = 1) USING (source, file_name)
    WHERE line_no > 1
)
SELECT *,
       cells[len(header) + 1 - list_position(list_reverse(header), 'invoice_id')] AS invoice_id,
       cells[len(header) + 1 - list_position(list_reverse(header), 'legal_entity')] AS legal_entity,
       cells[len(header) + 1 - list_position(list_reverse(header), 'counter_party')] AS counter_party,
       cells[len(header) + 1 - list_position(list_reverse(header), 'rating')] AS rating,
       cells[len(header) + 1 - list_position(list_reverse(header), 'status')] AS status,
       cells[len(header) + 1 - list_position(list_reverse(header), 'value')] AS value,
       cells[len(header) + 1 - list_position(list_reverse(header), 'tier')] AS tier
FROM records
