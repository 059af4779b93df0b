SELECT to_json(struct_pack(legal_entity, counter_party))::VARCHAR AS key,
       to_json(struct_pack(invoice_id, rating, status, value))::VARCHAR AS record
FROM invoices
