SELECT status AS ledger, invoice_id, legal_entity, counter_party, value AS amount FROM invoices
